"""Full-precision ridge logistic regression, for analyses that report the fitted weights.

Spark ML's L-BFGS takes dozens of passes and stops about 1e-7 from the optimum, at a point that depends on row
order. With few terms, Newton's method converges to full precision in about seven passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_PASSES = 100

# Convergence is quadratic, so after a step this small the remaining error is about its square.
STEP_TOLERANCE = 1e-7


def fit_ridge_logistic(df: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the mean log loss plus half the sum of ``penalties * weights ** 2``.

    ``df`` must have a binary ``label`` with both classes present, and ``point``, an array of one double per weight.
    """
    weights = np.zeros(len(penalties))
    step = np.zeros(len(penalties))
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        trial_weights = weights - step
        loss, gradient, hessian = _mean_loss_and_derivatives(df, trial_weights)
        loss += penalties @ trial_weights**2 / 2
        if loss > best_loss + 1e-10:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * weights
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights - step
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


def _mean_loss_and_derivatives(
    df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian in one pass by merging fixed-size per-partition sums."""
    n_terms = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 + n_terms + n_terms * n_terms)
        for batch in batches:
            x = batch["point"].flatten().to_numpy().reshape(-1, n_terms)
            label = batch["label"].to_numpy()
            log_odds = x @ weights
            probability = np.exp(-np.logaddexp(0, -log_odds))
            loss = np.sum(np.logaddexp(0, log_odds) - label * log_odds)
            hessian = (x.T * probability * (1 - probability)) @ x
            totals += np.concatenate(
                [[len(x), loss], x.T @ (probability - label), hessian.ravel()]
            )
        yield pa.record_batch({"position": np.arange(len(totals)), "total": totals})

    partial_sums_df = df.select("label", "point").mapInArrow(
        aggregate_partition, "position bigint, total double"
    )
    count, *totals = (
        total
        for _, total in sorted(
            partial_sums_df.groupBy("position").sum("total").collect()
        )
    )
    means = np.array(totals) / count
    return (
        means[0],
        means[1 : 1 + n_terms],
        means[1 + n_terms :].reshape(n_terms, n_terms),
    )
