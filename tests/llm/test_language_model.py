"""Test the HMM forward-backward recursions against sums over all state paths, and scores against unigram counts."""

import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.hidden_markov import (
    HmmParameters,
    expected_counts,
    log10_likelihoods,
)
from forecourt.llm.jobs import likelihood_report
from forecourt.llm.language_model import (
    LanguageModelConfig,
    fit_and_score,
    fit_language_model,
    score_texts,
)
from tests.llm.support import (
    NO_BROADCASTS,
    column_by_id,
    make_documents,
    edge_case_documents,
    random_text,
)
from tests.support import (
    assert_same_rows,
    collect_records,
    sample_tables_path,
    session_options,
    sorted_tuples,
)

SMALL_MODEL_SHAPE = LanguageModelConfig(
    states=3, word_symbols=20, shared_symbols=5, iterations=2
)


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(0)
    sequences = [[1, 0], [3, 3, 2, 0, 1], [2], [0, 1, 3]]
    model = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    likelihoods = []
    counts = HmmParameters(*map(np.zeros_like, model))
    for symbols in sequences:
        path_probabilities = {
            path: model.start[path[0]]
            * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
            * model.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            for table, indices in zip(
                counts, (path[:1], pairwise(path), zip(symbols, path))
            ):
                for index in indices:
                    table[index] += probability / likelihoods[-1]

    batch = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    assert log10_likelihoods(model, *batch) == pytest.approx(np.log10(likelihoods))
    assert expected_counts(model, *batch).flat() == pytest.approx(counts.flat())


def test_sample_corpus_matches_unigram_counts_and_model_beats_baseline(spark):
    source_dir = sample_tables_path("sf0.01")
    texts = column_by_id(source_dir, "documents", "text")
    rows = collect_records(likelihood_report(spark, source_dir))
    counts = Counter(
        token
        for row in rows
        if not row["held_out"]
        for token in tokens(texts[row["doc_id"]])
    )
    total = counts.total()
    assert len(rows) == len(texts)
    for row in rows:
        token_frequencies = [counts[token] for token in tokens(texts[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_frequencies),
            np.count_nonzero(token_frequencies),
            total,
        )
        baseline_score = np.log10(
            (np.array(token_frequencies) + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        assert row["base_score"] == pytest.approx(baseline_score, rel=1e-10)
    assert (
        np.mean(
            [
                (row["score"] - row["base_score"]) / row["n_tokens"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.3
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    train_docs = make_documents(spark, enumerate(["a", "b a", "c"] + [""] * 60))
    model = fit_language_model(
        train_docs,
        LanguageModelConfig(states=2, word_symbols=2, shared_symbols=1, iterations=1),
    )
    all_texts = [
        " ".join(words)
        for size in range(7)
        for words in product(["a", "b", "c", "unknown"], repeat=size)
    ]
    total = (
        score_texts(make_documents(spark, enumerate(all_texts)), model)
        .selectExpr("sum(pow(10, score))")
        .first()[0]
    )
    assert 1 - 1e-4 < total <= 1


def test_likelihood_increases_with_iterations(spark):
    docs = make_documents(
        spark,
        [(n, random_text(n, 80, 10).replace("w", "ab"[n % 2])) for n in range(40)],
    )
    configs = [
        LanguageModelConfig(
            states=2, word_symbols=30, shared_symbols=1, iterations=count
        )
        for count in (0, 1, 4)
    ]
    totals = [
        fit_and_score(docs, F.lit(False), config).agg(F.sum("score")).first()[0]
        for config in configs
    ]
    assert totals[0] < totals[1] < totals[2]


def test_scores_are_independent_of_word_lookup_strategy_and_partitioning(spark):
    docs = make_documents(spark, [(n, random_text(n, 100)) for n in range(50)])
    held_out = F.col("doc_id") < 10
    expected = fit_and_score(docs, held_out, SMALL_MODEL_SHAPE).toArrow()
    with session_options(spark, NO_BROADCASTS):
        join_config = LanguageModelConfig(
            **vars(SMALL_MODEL_SHAPE) | {"held_words": 20}
        )
        assert_same_rows(
            fit_and_score(docs.repartition(5), held_out, join_config), expected
        )


@pytest.mark.parametrize("held_out", ["doc_id = 6", "true"])
def test_edge_case_rows_get_finite_scores_even_without_training_data(spark, held_out):
    scored = fit_and_score(
        make_documents(spark, edge_case_documents()),
        F.expr(held_out),
        SMALL_MODEL_SHAPE,
    )
    rows = sorted_tuples(scored.select("doc_id", "n_tokens", "score"))
    assert [row[:2] for row in rows] == [
        (None, 3),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 60_001),
        (5, 9),
        (5, 9),
        (6, 2),
    ]
    assert all(-math.inf < score < 0 for _, _, score in rows) and rows[
        5
    ] == pytest.approx(rows[6])


def test_empty_table_returns_no_scores(spark):
    assert (
        sorted_tuples(
            fit_and_score(make_documents(spark, []), F.lit(False), SMALL_MODEL_SHAPE)
        )
        == []
    )
