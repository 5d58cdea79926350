"""Test index-based decontamination against a sliding-window scan of every text."""

import random

import pytest

from forecourt.llm.decontamination import (
    OverlapConfig,
    compute_contamination,
    drop_contaminated,
)
from forecourt.llm.jobs import contamination_report
from forecourt.llm.phrase_index import build_index, find_phrases, read_index
from forecourt.runtime import literal_frame
from tests.llm.support import (
    NO_BROADCASTS,
    make_documents,
    edge_case_documents,
    random_text,
    run_job_sql,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    sample_tables_path,
    session_options,
    sorted_tuples,
)

BENCHMARK_ITEM = " ".join(f"quiz{i}" for i in range(13))


def make_benchmark(spark, *items):
    return literal_frame(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS words", "0 AS start"
    )


def test_sample_corpus_matches_sliding_window_reference(spark):
    source_dir = sample_tables_path("sf0.01")
    assert_same_rows(
        contamination_report(spark, source_dir),
        run_job_sql(source_dir, "contamination_report"),
    )


@pytest.mark.parametrize("options", [{}, NO_BROADCASTS])
def test_repetitive_texts_and_short_items_match_sliding_window_reference(
    spark, tmp_path, options
):
    rng = random.Random(0)

    def make_text(num_words):
        words = rng.choices(
            ["the", "The", "of", "École", "école", "éCOLE", "9"],
            [9, 3, 2, 1, 1, 1, 1],
            k=num_words,
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    texts = [make_text(rng.randrange(60)) for _ in range(120)] + ["the " * 40, None]
    items = [
        *(text[20:120] for text in texts[:12]),
        "the " * 13,
        "École of",
        "9 9 9",
        "unseen the",
        "...",
        None,
    ]
    source_dir = write_tables(
        tmp_path,
        documents={"doc_id": range(len(texts)), "text": texts},
        benchmark={"item_id": range(len(items)), "text": items},
    )
    with session_options(spark, options):
        assert_same_rows(
            contamination_report(spark, source_dir),
            run_job_sql(source_dir, "contamination_report"),
        )


def test_persisted_index_supports_exact_and_proximity_queries(spark, tmp_path):
    texts = [
        "x rare b c d",
        "rare b gap c d",
        "rare c b d",
        "rare b gap gap c d",
        "b c d b c d",
    ]
    build_index(make_documents(spark, enumerate(texts)), tmp_path / "index")
    index = read_index(spark, str(tmp_path / "index"))
    phrases = literal_frame(
        spark,
        [("p", "RARE b c d".split()), ("none", [])],
        "phrase_id string, words array<string>",
    )
    assert sorted_tuples(find_phrases(index, phrases)) == [("p", 0, 1, 4, True)]
    proximity_matches = sorted_tuples(find_phrases(index, phrases, slack=1))
    assert proximity_matches == [
        ("p", 0, 1, 4, True),
        ("p", 1, 0, 4, False),
        ("p", 2, 0, 3, False),
    ]


def test_drops_documents_at_five_percent_overlap(spark):
    overlapping_rows = [
        (10, f"{random_text(1, 247)} {BENCHMARK_ITEM}"),
        (11, f"{random_text(1, 248)} {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
    ]
    docs = make_documents(
        spark, edge_case_documents() + overlapping_rows + overlapping_rows[:2]
    )
    decontaminated = drop_contaminated(
        docs, make_benchmark(spark, (1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (2, None))
    )
    assert decontaminated.columns == docs.columns
    assert [doc_id for (doc_id,) in sorted_tuples(decontaminated.select("doc_id"))] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        11,
        11,
    ]


def test_handles_null_item_id_and_empty_tables(spark):
    index = build_index(
        make_documents(
            spark, [(1, f"{random_text(1, 50_000)} {BENCHMARK_ITEM}"), (2, None)]
        )
    )
    contamination = compute_contamination(
        index, make_benchmark(spark, (None, BENCHMARK_ITEM)), OverlapConfig(percent=0)
    )
    assert sorted_tuples(contamination) == [
        (1, 50_013, 13, [], True),
        (2, 0, 0, [], False),
    ]
    assert sorted_tuples(
        compute_contamination(index, make_benchmark(spark)).select("n_hit")
    ) == [(0,), (0,)]
    assert (
        sorted_tuples(
            compute_contamination(
                build_index(make_documents(spark, [])),
                make_benchmark(spark, (1, BENCHMARK_ITEM)),
            )
        )
        == []
    )
