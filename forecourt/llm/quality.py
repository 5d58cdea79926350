"""Ranks documents by quality with a Bradley-Terry model and accepts or rejects them using a quantile threshold.

A document's strength is linear in its text features. One document is preferred to another with probability
``sigmoid(difference of strengths)``, so the model is fitted with logistic loss on feature differences. Strengths are
only identified up to an additive constant, so the threshold is a quantile rather than a fixed strength.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import sample_labels, select_texts
from forecourt.llm.recurrent import sigmoid
from forecourt.llm.text_features import FEATURES, text_features
from forecourt.llm.words import from_binary, text_chunks
from forecourt.operators.ranking import with_running_total
from forecourt.operators.skew import lookup_join
from forecourt.runtime import materialize_as_table

# Scores are scaled so that a document exactly at the threshold gets this score.
PASS_SCORE = 0.3

_MAX_NEWTON_STEPS = 50


def pairs_from_labels(
    docs: DataFrame, labels: DataFrame, per_class: int = 5000, num_shifts: int = 4
) -> DataFrame:
    """Build ``(preferred, other)`` id pairs from binary labels, sampling at most ``per_class`` documents per label.

    The two classes are zipped in hash order, cycling the smaller one, at ``num_shifts`` different offsets. Every
    sampled document is used, and the number of pairs grows linearly rather than quadratically with the sample size.
    """
    sample = (
        sample_labels(docs, labels, per_class)
        .withColumn("draw", F.xxhash64("doc_id"))
        .toArrow()
        .sort_by("draw")
    )
    neg_ids, pos_ids = (
        sample["doc_id"].to_numpy()[sample["label"].to_numpy() == label]
        for label in (0, 1)
    )
    pairs_per_shift = (
        max(len(pos_ids), len(neg_ids)) if len(pos_ids) and len(neg_ids) else 0
    )
    idx, shift = np.divmod(np.arange(pairs_per_shift * num_shifts), num_shifts)
    pairs = pa.table(
        {
            "preferred": pos_ids.take(idx, mode="wrap"),
            "other": neg_ids.take(idx + shift, mode="wrap"),
        }
    )
    return docs.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 50_000, penalty: float = 0.1
) -> np.ndarray:
    """Fit one weight per entry of ``FEATURES`` on at most ``max_pairs`` ``(preferred, other)`` document id pairs.

    Pairs are sampled by hash, so the result is deterministic. Duplicate pairs count each time, and pairs with a null
    or unknown id are ignored. With no pairs, all weights are 0. ``penalty`` is the L2 regularization strength.
    """

    @F.arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        vectors = (
            vector
            for chunk in text_chunks(texts)
            for vector in text_features(texts[chunk])
        )
        return pa.array([vector.tobytes() for vector in vectors], pa.binary())

    valid_pairs = pairs.select(
        F.col("preferred").cast("long"), F.col("other").cast("long")
    ).dropna()
    sampled_pairs = materialize_as_table(
        valid_pairs.orderBy(F.xxhash64("preferred", "other")).limit(max_pairs)
    )
    doc_ids = sampled_pairs.selectExpr("explode(array(preferred, other)) AS doc_id")
    features = lookup_join(
        select_texts(docs), doc_ids, "doc_id", how="left_semi"
    ).withColumn("features", featurize("text"))
    vectors = (
        features.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )
    pair_table = sampled_pairs.toArrow()
    for side in ("preferred", "other"):
        pair_table = pair_table.join(
            vectors.rename_columns([side, f"of_{side}"]), side, join_type="inner"
        )
    pair_table = pair_table.sort_by(
        [("preferred", "ascending"), ("other", "ascending")]
    )
    preferred, other = (
        from_binary(pair_table[c].combine_chunks(), np.float64)[0]
        for c in ("of_preferred", "of_other")
    )
    return bradley_terry_weights(
        (preferred - other).reshape(-1, len(FEATURES)), penalty
    )


def bradley_terry_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize ``sum(log(1 + exp(-differences @ w))) + penalty * w @ w / 2`` using Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        misrank_prob = sigmoid(-differences @ weights)
        hessian = (
            differences.T * (misrank_prob * (1 - misrank_prob))
        ) @ differences + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, differences.T @ misrank_prob - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def document_strengths(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute and materialize ``(doc_id, strength)`` for every row, including duplicates.

    Strength depends only on the full text, so identical texts have equal strengths. Null text is treated as empty.
    """

    @F.arrow_udf("double")
    def strength_udf(texts: pa.Array) -> pa.Array:
        chunk_strengths = (
            (text_features(texts[chunk]) * weights).sum(axis=1)
            for chunk in text_chunks(texts)
        )
        return pa.array(np.concatenate([np.empty(0), *chunk_strengths]))

    return materialize_as_table(
        select_texts(docs).select(
            "doc_id", F.round(strength_udf("text"), 9).alias("strength")
        )
    )


def find_best_cutoff_quantile(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the cutoff quantile, over all documents, that minimizes misclassifications of the binary ``labels``.

    Documents below the cutoff are rejected. Ties resolve to the midpoint. Returns 0 if there are no labels.
    """
    doc_gains = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.sum(1 - 2 * F.col("label")).alias("gain"))
    )
    by_strength = strengths.join(doc_gains, "doc_id", "left").groupBy("strength")
    by_strength = by_strength.agg(
        F.count("*").alias("rows"), F.zeroifnull(F.sum("gain")).alias("gain")
    )
    cdf = with_running_total(by_strength, [], ["strength"], F.col("rows")).filter(
        "gain != 0"
    )
    cdf = cdf.selectExpr(
        "strength",
        "gain",
        "before / total AS below",
        "(before + rows) / total AS through",
    )
    cumulative_gains = with_running_total(cdf, [], ["strength"], F.col("gain"))
    best_gain, lower_quantile, upper_quantile = cumulative_gains.selectExpr(
        "max(before + gain)",
        "min_by(through, (-before - gain, strength))",
        "max_by(below, (before, strength))",
    ).first()
    return (
        (lower_quantile + max(lower_quantile, upper_quantile)) / 2
        if best_gain and best_gain > 0
        else 0.0
    )


def strength_at_quantile(strengths: DataFrame, quantile: float) -> float:
    """Return the exact minimum strength after dropping the bottom ``quantile`` of rows, or infinity if none remain."""
    ranked = with_running_total(
        strengths.groupBy("strength").count(), [], ["strength"], F.col("count")
    )
    threshold = (
        ranked.filter(F.expr("(before + count) / total") > quantile)
        .select(F.min("strength"))
        .first()[0]
    )
    return math.inf if threshold is None else threshold


def quality_scores(strengths: DataFrame, quantile: float) -> DataFrame:
    """Return ``(doc_id, strength, score, accepted)``, rejecting at most the bottom ``quantile`` of rows.

    Rows tied at the threshold are all accepted. The score increases with strength from 0 to 1, and is at least
    ``PASS_SCORE`` if and only if the document is accepted.
    """
    margin = F.col("strength") - strength_at_quantile(strengths, quantile)
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * F.exp(-margin))
    return strengths.select(
        "doc_id", "strength", score.alias("score"), (margin >= 0).alias("accepted")
    )
