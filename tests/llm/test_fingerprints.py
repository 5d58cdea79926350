"""Test that fingerprints match the Order MinHash collision probability and are sensitive to order and repetition."""

import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from forecourt.llm.fingerprints import (
    CHARACTER_SYMBOLS,
    OrderMinHash,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from forecourt.runtime import literal_frame
from tests.llm.support import make_documents, edge_case_documents, random_text
from tests.support import sorted_tuples


def compute_similarities(spark, pairs, config):
    pairs_df = literal_frame(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints = pairs_df.select(
        "n", fingerprint("a", config).alias("a"), fingerprint("b", config).alias("b")
    )
    return [
        value
        for _, value in sorted_tuples(
            fingerprints.select("n", fingerprint_similarity("a", "b"))
        )
    ]


def expected_similarity(first, second):
    """Return the fraction of pairs of occurrence-numbered words that appear in both texts in the same order."""

    def index_occurrences(words):
        return {
            (word, Counter(words[:position])[word]): position
            for position, word in enumerate(words)
        }

    a = index_occurrences(first)
    b = index_occurrences(second)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return concordant_pairs / comb(len(a.keys() | b.keys()), 2)


@pytest.mark.parametrize(
    "second", ["abcdefgh", "efghabcd", "hgfedcba", "abcdefxy", "abdcefgha"]
)
def test_slot_collision_rate_matches_brute_force_probability(spark, second):
    pairs = [
        [" ".join(f"{word}{trial}" for word in text) for text in ("abcdefgh", second)]
        for trial in range(500)
    ]
    similarities = compute_similarities(
        spark, pairs, OrderMinHash(kmer_size=1, slots=16)
    )
    assert sum(similarities) / len(similarities) == pytest.approx(
        expected_similarity("abcdefgh", second), abs=0.04
    )


def test_similarity_decreases_with_edit_rate(spark):
    words = random_text(1, 2000).split()
    rng = random.Random(1)
    edited_texts = [
        " ".join("edit" if rng.random() < rate else word for word in words)
        for rate in (0, 0.02, 0.1, 0.4)
    ]
    similarities = compute_similarities(
        spark,
        [(edited_texts[0], text) for text in edited_texts],
        OrderMinHash(slots=256),
    )
    assert similarities[0] == 1 > similarities[1] > similarities[2] > similarities[3]


def test_similarity_is_sensitive_to_repetition_and_long_text_suffix(spark):
    prefix = random_text(2, 20_000)
    pairs = [
        (random_text(3, 50) + " ", (random_text(3, 50) + " ") * 5),
        (f"{prefix} {random_text(5, 9000)}", f"{prefix} {random_text(6, 9000)}"),
    ]
    repeated, different_suffix = compute_similarities(
        spark, pairs, OrderMinHash(slots=128)
    )
    assert repeated < 0.2 < different_suffix < 0.6


def test_supports_character_level_fingerprints(spark):
    text = random_text(4, 300).replace(" ", "")
    config = OrderMinHash(kmer_size=5, slots=64, symbols=CHARACTER_SYMBOLS)
    shifted, unrelated = compute_similarities(
        spark,
        [(text, "x" + text), (text, random_text(5, 300).replace(" ", ""))],
        config,
    )
    assert shifted > 0.9 and unrelated < 0.1


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = sorted_tuples(
        fingerprint_documents(make_documents(spark, edge_case_documents()))
    )
    assert [doc_id for doc_id, _ in rows] == [None, 1, 2, 3, 4, 5, 5, 6]
    fingerprints = [value for _, value in rows]
    assert {len(value) for value in fingerprints} == {256} and len(
        set(fingerprints)
    ) == 5
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[5] == fingerprints[6]
    )
    assert sorted_tuples(fingerprint_documents(make_documents(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    fingerprint_documents(
        spark.range(9).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"))
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
