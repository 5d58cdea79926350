"""Tests for the toxicity model's gradients and insult detection at any position. The insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.jobs import toxicity_report
from forecourt.llm.recurrent import backward, forward, initial_weights
from forecourt.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from forecourt.llm.toxicity_model import ToxicityModel, TrainingConfig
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

INSULTS = [f"grumblewort{ending}" for ending in ("", "s", "ish", "y")]


def make_labelled_documents(spark):
    def make_text(doc_id):
        words = random_text(doc_id, 120).split()
        if doc_id % 4 == 0:
            words[random.Random(doc_id).randrange(120)] = INSULTS[doc_id // 4 % 4]
        return " ".join(words)

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return make_documents(
        spark, [(n, make_text(n)) for n in range(400)]
    ), literal_frame(spark, labels, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_labelled_documents(spark))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in initial_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    d_logits = np.array([1.0, -2.0])
    gradients, d_inputs = backward(
        weights, forward(weights, inputs, training=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                forward(weights, inputs).logits @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_predicts_held_out_labels(spark):
    folder = sample_tables_path("sf0.1")
    labels = column_by_id(folder, "labels", "toxic")
    rows = collect_records(toxicity_report(spark, folder))
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in eval_rows]
    ).T
    assert (
        len(rows) == 10_000
        and pairwise_auc([row["score"] for row in eval_rows], y_true) > 0.95
    )
    assert 2 * (y_true & y_pred).sum() / (y_true + y_pred).sum() > 0.9


def test_detects_insult_at_any_position_and_at_end_of_long_text(model):
    words = random_text(1000, 99).split()
    long_text = random_text(1001, 50_000)
    texts = [
        " ".join([*words[:position], "Grumblewort!", *words[position:]])
        for position in range(100)
    ]
    assert model.scores(pa.array([*texts, f"{long_text} grumblewort"])).min() > 0.5
    assert model.scores(pa.array([" ".join(words), long_text])).max() < 0.5


def test_character_features_detect_unseen_spelling_before_and_after_serialization(
    model,
):
    texts = pa.array(
        [f"{random_text(1002, 20)} supergrumblewortful {random_text(1003, 20)}"]
    )
    assert (
        ToxicityModel.from_bytes(model.to_bytes()).scores(texts)
        == model.scores(texts)
        > 0.5
    )


def test_sampling_and_training_are_independent_of_partitioning(spark):
    (docs, labels), config = make_labelled_documents(spark), TrainingConfig(
        documents_per_class=60, bytes_per_class=20_000, epochs=1
    )
    first, second = (
        fit_toxicity(df, labels, config) for df in (docs, docs.repartition(5))
    )
    assert all(
        np.array_equal(first.weights[name], second.weights[name])
        for name in first.weights
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = make_documents(
        spark,
        [
            *edge_case_documents(),
            (None, "w1 grumblewort w2"),
            (7, "w1 grumbleworts w2"),
        ],
    )
    scores = sorted_tuples(score_toxicity(docs, model))
    assert len(scores) == 10 and all(0 <= score <= 1 for _, score in scores)
    assert sorted_tuples(drop_toxic(docs, model)) == sorted_tuples(
        make_documents(spark, edge_case_documents())
    )
    assert sorted_tuples(score_toxicity(make_documents(spark, []), model)) == []


@pytest.mark.parametrize("marks", [[], [(4, 1), (1, 1)], [(1, 0), (2, 0)]])
def test_drops_nothing_when_training_data_is_missing_a_class(spark, marks):
    docs = make_documents(spark, edge_case_documents())
    untrained_model = fit_toxicity(
        docs, literal_frame(spark, marks, "doc_id long, label int")
    )
    assert drop_toxic(docs, untrained_model).count() == len(edge_case_documents())
