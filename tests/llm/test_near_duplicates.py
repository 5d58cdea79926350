"""Test near-duplicate grouping against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.jobs import near_duplicate_report
from forecourt.llm.minmax import min_max_signatures, build_shingle_sets
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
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


def make_near_duplicate_texts():
    """Generate duplicates, near-threshold variants, a transitive chain, and many texts that only share a passage."""
    rng = random.Random(0)
    base_words = random_text(0, 100).split()

    def make_variant(num_edits):
        words = list(base_words)
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    chain_words = [f"c{i}" for i in range(200)]
    passage = random_text(1, 70)
    texts = [make_variant(rng.randrange(12)) for _ in range(120)] + [
        "Same  words",
        "same WORDS\n",
    ] * 40
    texts += [" ".join(chain_words[start : start + 46]) for start in range(0, 150, 5)]
    texts += [
        f"{passage} {random_text(100 + i // 2, 25)} end{i % 4}" for i in range(80)
    ]
    texts += [f"{passage} {random_text(200 + i, 25)}" for i in range(40)] + [
        "É",
        "é",
        "one",
        "ONE",
        "",
        None,
    ]
    return rng.sample(texts, len(texts))


def test_sample_corpus_matches_all_pairs_reference(spark):
    source_dir = sample_tables_path("sf0.01")
    assert_same_rows(
        near_duplicate_report(spark, source_dir),
        run_job_sql(source_dir, "near_duplicate_report"),
    )


def test_tiled_comparison_without_broadcasts_matches_all_pairs_reference(
    spark, tmp_path
):
    texts = make_near_duplicate_texts()
    source_dir = write_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    with session_options(spark, NO_BROADCASTS):
        groups = near_duplicate_groups(
            make_documents(spark, enumerate(texts)),
            SimilarityConfig(2, block_documents=8),
        )
        assert_same_rows(groups, run_job_sql(source_dir, "near_duplicate_report"))


def test_deduplicates_edge_case_rows_and_copy_with_short_suffix(spark):
    rows = edge_case_documents()
    docs = make_documents(
        spark,
        [
            *rows,
            (7, rows[3][1] + " more"),
            (8, rows[3][1] + " " + random_text(8, 30_000)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in sorted_tuples(deduplicated.select("doc_id"))] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
    ]


def test_empty_table_returns_no_groups(spark):
    assert sorted_tuples(near_duplicate_groups(make_documents(spark, []))) == []


@given(
    st.lists(st.text("aAbé \n", max_size=24), min_size=1, max_size=6), st.integers(1, 5)
)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts, shingle_size):
    tokenized_texts = [text.replace("A", "a").split() for text in texts]
    exact_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in tokenized_texts
    ]
    values, offsets = build_shingle_sets(pa.array(texts), shingle_size)
    hashed_sets = [set(hashes) for hashes in np.split(values, offsets[1:-1])]
    assert list(np.diff(offsets)) == [len(shingles) for shingles in exact_sets]
    assert [len(hashed_sets[0] & hashes) for hashes in hashed_sets] == [
        len(exact_sets[0] & shingles) for shingles in exact_sets
    ]


def test_min_max_estimates_are_unbiased_with_lower_variance_than_minhash():
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(side, side + 3))
        for pair in range(4000)
        for side in (0, 1)
    ]
    signatures = min_max_signatures(
        build_shingle_sets(pa.array(texts), 1), permutations=16
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 32
