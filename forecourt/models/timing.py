"""Models trained on historical scoring set snapshots to avoid training-serving skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, ONE_DAY, Settings, month_ends
from forecourt.functions.arithmetic import flag
from forecourt.functions.dates import follows_within_days
from forecourt.models.propensity import ActivationModel, Term, model_terms
from forecourt.operators.facts import union_by_name
from forecourt.operators.shuffles import repartition_by_key, estimate_task_count
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize
from forecourt.sources import Source


def walk_forward_scores(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    months: int = 12,
    scored_months: int = 3,
) -> DataFrame:
    """Run a walk-forward backtest, retraining and scoring at each of the last ``scored_months`` month ends.

    Each model is trained only on snapshots whose outcome period had ended by its scoring date.
    """
    programme = Programme(spark, source, settings)
    dates = month_ends(settings.scoring.as_of, months)
    horizon = settings.outcome.days
    snapshots_df = _build_snapshots(
        programme, dates, known_through=dates[-1] + timedelta(days=horizon)
    )
    snapshots_df = snapshots_df.withColumn(
        "label", follows_within_days("activated_on", "t0", horizon)
    )

    def retrain_and_score(as_of: date) -> DataFrame:
        training_df = snapshots_df.filter(
            F.col("t0") <= as_of - timedelta(days=horizon)
        )
        scored_df = ActivationModel.fit(training_df, model_terms(settings)).score(
            snapshots_df.filter(F.col("t0") == as_of)
        )
        return scored_df.selectExpr(
            "t0 AS as_of", "user_id", "label AS outcome", "score"
        )

    return union_by_name(
        *run_in_parallel(
            spark,
            [partial(retrain_and_score, as_of) for as_of in dates[-scored_months:]],
        )
    )


def time_to_activation_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    horizons: Sequence[int] = (7, 30, 90),
    trained_as_of: date | None = None,
) -> DataFrame:
    """Predict each scored user's probability of activating within each horizon, as ``p_<days>d``.

    Fits a discrete-time hazard model on the scoring set of ``trained_as_of`` (by default four month ends back)
    and the outcomes observed up to the as-of date. A single logistic regression estimates the hazard for users
    still at risk in each interval between horizons, so the cumulative probabilities are non-decreasing.
    """
    as_of = settings.scoring.as_of
    trained_as_of = trained_as_of or month_ends(as_of, 5)[0]
    intervals = list(pairwise([0, *sorted(horizons)]))
    if (as_of - trained_as_of).days < max(horizons):
        raise ValueError(
            "the training date must lie at least the longest horizon before the as-of date"
        )

    snapshots_df = _build_snapshots(
        Programme(spark, source, settings), [trained_as_of, as_of], known_through=as_of
    )
    duration = F.datediff("activated_on", "t0")
    at_risk_df = union_by_name(
        *(
            snapshots_df.filter(
                (F.col("t0") == trained_as_of)
                & (duration.isNull() | (duration > start))
            ).withColumns({"horizon": F.lit(end), "label": flag(duration <= end)})
            for start, end in intervals
        )
    )
    interval_terms = {
        f"to_day_{end}": Term("horizon", f"double(horizon = {end})")
        for _, end in intervals
    }
    model = ActivationModel.fit(at_risk_df, model_terms(settings) | interval_terms)

    scoring_df = snapshots_df.filter(F.col("t0") == as_of)
    survival = F.lit(1.0)
    probabilities = []
    for _, end in intervals:
        scoring_df = model.score(
            scoring_df.withColumn("horizon", F.lit(end)), f"hazard_{end}"
        )
        survival *= 1 - F.col(f"hazard_{end}")
        probabilities.append((1 - survival).alias(f"p_{end}d"))
    return scoring_df.select("user_id", *probabilities)


def _build_snapshots(
    programme: Programme, dates: Sequence[date], known_through: date
) -> DataFrame:
    """Build a scoring set for each date and join the activation dates observed up to ``known_through``."""
    cohort = programme.scoring_cohort(dates).materialized()
    features_df = programme.dataset(cohort)
    activations_df = programme.activations(before=known_through + ONE_DAY)
    n_tasks = estimate_task_count(cohort.members, activations_df)
    return materialize(
        repartition_by_key(features_df, n_tasks, "user_id").join(
            repartition_by_key(activations_df, n_tasks, "user_id"), "user_id", "left"
        )
    )
