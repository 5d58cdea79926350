"""Test that each corpus pipeline stage handles its injected test cases and leaves clean documents unchanged."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from forecourt.llm.corpus import read_table
from forecourt.runtime import literal_frame, materialize_as_table
from tests.llm.support import column_by_id, edge_case_documents, random_text
from tests.support import collect_records, sample_tables_path, sorted_tuples


def test_each_stage_handles_injected_cases(spark):
    source_dir = sample_tables_path("sf0.01")
    texts = column_by_id(source_dir, "documents", "text")
    toxic_labels = column_by_id(source_dir, "labels", "toxic")
    languages = column_by_id(source_dir, "documents", "lang")
    toxic_text = next(
        texts[doc_id]
        for doc_id in sorted(toxic_labels)
        if toxic_labels[doc_id] and languages[doc_id] == "en"
    )
    benchmark_text = pq.read_table(Path(source_dir, "benchmark.parquet"))["text"][
        0
    ].as_py()
    # The email address is fictitious.
    injected_texts = {
        10: toxic_text,
        11: random_text(1, 300),
        12: random_text(1, 301),
        13: benchmark_text,
        14: "Write to jane.roe@example.org",
    }
    rows = [
        (doc_id, text, None, "test", len(text or ""))
        for doc_id, text in [*edge_case_documents(), *injected_texts.items()]
    ]
    docs = literal_frame(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )

    dropped_ids_by_stage = {}
    for name, stage in STAGES[:-1]:
        stage_output = materialize_as_table(stage(spark, docs, source_dir))
        assert stage_output.dtypes == read_table(spark, source_dir, "documents").dtypes
        dropped_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in sorted_tuples(
                docs.select("doc_id").exceptAll(stage_output.select("doc_id"))
            )
        ]
        docs = stage_output
    assert dropped_ids_by_stage == {
        "toxicity": [10],
        "near_duplicates": [5, 12],
        "decontamination": [13],
        "personal_data": [],
    }
    assert {row[0] for row in set(sorted_tuples(docs)) - set(rows)} == {14}

    pieces = collect_records(STAGES[-1][1](spark, docs, source_dir))
    assert {piece["doc_id"] for piece in pieces} == {None, 1, 2, 3, 4, 5, 6, 11, 14}
    assert all(
        len(np.frombuffer(piece["ids"], "<u4")) == piece["length"] for piece in pieces
    )


def test_empty_tables_return_no_sequences(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(Path(sample_tables_path("sf0.001"), f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert sorted_tuples(run(spark, str(tmp_path))) == []
