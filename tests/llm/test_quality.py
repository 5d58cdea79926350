"""Test that the ranker recovers synthetic preferences, separates held-out labels and thresholds at exact quantiles."""

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import quality
from forecourt.llm.jobs import quality_report
from forecourt.llm.text_features import FEATURES, text_features
from forecourt.runtime import literal_frame
from tests.llm.support import (
    column_by_id,
    make_documents,
    edge_case_documents,
    random_text,
)
from tests.support import (
    pairwise_auc,
    collect_records,
    sample_tables_path,
    sorted_tuples,
)


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, label int")


def test_predicts_held_out_labels(spark):
    source_dir = sample_tables_path("sf0.01")
    labels = column_by_id(source_dir, "labels", "quality")
    rows = collect_records(quality_report(spark, source_dir))
    assert len(rows) == 1000
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    eval_set = [
        (row, labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        pairwise_auc(
            [row["score"] for row, _ in eval_set], [label for _, label in eval_set]
        )
        > 0.98
    )
    assert np.mean([row["predicted"] == label for row, label in eval_set]) > 0.97


def test_newton_solver_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality.bradley_terry_weights(
        differences * np.where(first_preferred, 1, -1)[:, None], penalty=0.1
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_ranks_unseen_documents_from_graded_preferences(spark):
    docs = make_documents(
        spark, [(n, random_text(n, 200) + " $$$" * (n % 5 * 10)) for n in range(55)]
    )
    preference_pairs = [(n, n + 1) for n in range(50) if n % 5 < 4] + [
        (None, 1),
        (1, 999),
    ]
    weights = quality.fit_ranker(
        docs, literal_frame(spark, preference_pairs, "preferred long, other long")
    )
    unseen_strengths = [
        value
        for _, value in sorted_tuples(
            quality.document_strengths(docs.filter("doc_id >= 50"), weights)
        )
    ]
    assert unseen_strengths == sorted(set(unseen_strengths), reverse=True)


def test_pairs_cover_all_labeled_documents_and_scale_linearly(spark):
    labels = make_labels(
        spark, [(n, int(n >= 10)) for n in range(100)] + [(5, 0), (100, None), (999, 0)]
    )
    pairs = sorted_tuples(
        quality.pairs_from_labels(
            make_documents(spark, [(n, "") for n in range(101)]), labels
        )
    )
    assert len(set(pairs)) == len(pairs) == 4 * 90
    assert [set(side) for side in zip(*pairs)] == [set(range(10, 100)), set(range(10))]


def test_threshold_is_exact_quantile_and_accepts_all_ties(spark):
    strengths = literal_frame(
        spark,
        enumerate([-900.0, 1, 2, 2, 2, 5, 6, 7, 8, 900]),
        "doc_id long, strength double",
    )
    for quantile, num_rejected in ((0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1, 10)):
        rows = collect_records(quality.quality_scores(strengths, quantile))
        assert [row["accepted"] for row in rows] == [
            row["score"] >= 0.3 for row in rows
        ]
        assert sum(not row["accepted"] for row in rows) == num_rejected
    labels = make_labels(spark, [(0, 1), (1, 0), (2, 0), (3, 0), (7, 1), (9, 1)])
    assert quality.find_best_cutoff_quantile(strengths, labels) == pytest.approx(0.6)


def test_features_match_expected_values_regardless_of_batch():
    single_features, batch_features = text_features(
        pa.array(["a b a b ##"])
    ), text_features(pa.array(["a", "", "a b a b ##", "## ##"]))
    assert np.array_equal(single_features[0], batch_features[2])
    features_by_name = dict(zip(FEATURES, single_features[0]))
    assert [
        features_by_name[name]
        for name in ("repeated_words", "repeated_pairs", "words_without_letters")
    ] == [0.4, 0.2, 0.2]
    assert features_by_name["symbols"] ** 2 == pytest.approx(0.2)


@pytest.mark.parametrize(
    ("rows", "marks"),
    [(edge_case_documents(), [(4, 1), (1, 0), (5, None)]), ([(1, "a")], []), ([], [])],
)
def test_handles_edge_case_rows_missing_labels_and_empty_table(spark, rows, marks):
    docs = make_documents(spark, rows)
    labels = make_labels(spark, marks)
    strengths = quality.document_strengths(
        docs, quality.fit_ranker(docs, quality.pairs_from_labels(docs, labels))
    )
    scored_rows = collect_records(
        quality.quality_scores(
            strengths, quality.find_best_cutoff_quantile(strengths, labels)
        )
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    accepted = {row["doc_id"]: row["accepted"] for row in scored_rows}
    assert (
        (accepted[4], accepted[1], accepted[2]) == (True, False, False)
        if marks
        else all(accepted.values())
    )
