"""Lookalike matching and user segmentation by purchase behaviour.

A buying profile has five features, each standardised over the training set: log transaction count, log spend,
and the shares of fuel, weekend and peak-hour purchases.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.models.scaling import standardised
from forecourt.operators.neighbours import nearest_neighbours
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize, resolve_output_folder
from forecourt.sources import Source, StoredTable

BUYING_PROFILE = {
    "log_tx_count": "ln(tx_count)",
    "log_spend": "ln(1 + greatest(double(spend), 0))",
    "fuel_share": "tx_fuel / tx_count",
    "weekend_share": "weekend_share",
    "peak_share": "peak_share",
}

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost result.
KMEANS_STARTS = 4


def activated_lookalikes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    lookalikes: int = 10,
) -> DataFrame:
    """Match each scoring set user to the activated training users with the nearest pre-activation buying profiles."""
    programme = Programme(spark, source, settings)
    programme.sources.check("users", "app_activity", "purchases")
    training_df, scoring_df = run_in_parallel(
        spark,
        [
            lambda: materialize(
                programme.eligible_buyers(
                    programme.training_cohort(), _buying_profile_columns()
                )
            ),
            lambda: materialize(
                programme.eligible_buyers(
                    programme.scoring_cohort(), _buying_profile_columns()
                )
            ),
        ],
    )
    cols = [
        F.col("user_id").alias("id"),
        standardised(training_df, [*map(F.col, BUYING_PROFILE)]).alias("point"),
    ]
    matches_df = nearest_neighbours(
        scoring_df.select(*cols),
        training_df.filter("label = 1").select(*cols),
        lookalikes,
    )
    return matches_df.selectExpr(
        "id AS user_id", "match_id AS lookalike_id", "match_rank", "distance"
    )


def behaviour_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster training users by pre-anchor buying profile and return each user's segment and centroid distance.

    Clustering does not use the label. Each segment's centroid, mean profile, size and activation rate are written
    to ``output``.
    """
    programme = Programme(spark, source, settings)
    users_df = materialize(
        programme.eligible_buyers(
            programme.training_cohort(), _buying_profile_columns()
        )
    )
    users_df = users_df.withColumn(
        "point", standardised(users_df, [*map(F.col, BUYING_PROFILE)])
    )
    centres = F.lit(_fit_cluster_centres(users_df, segments)).cast(
        "array<array<double>>"
    )

    squared_dist = "aggregate(zip_with(point, centre, (x, c) -> (x - c) * (x - c)), 0D, (total, x) -> total + x)"
    nearest = f"array_min(transform(centres, (centre, i) -> (sqrt({squared_dist}) AS distance, i AS segment, centre)))"
    assigned_df = (
        users_df.withColumn("centres", centres)
        .withColumn("nearest", F.expr(nearest))
        .select("*", "nearest.*")
    )

    summary_df = assigned_df.groupBy("segment", "centre").agg(
        F.count("*").alias("user_count"),
        F.avg("label").alias("activation_rate"),
        *(F.avg(name).alias(f"mean_{name}") for name in BUYING_PROFILE),
    )
    StoredTable(spark, resolve_output_folder(spark, output, "segments")).replace(
        summary_df, axes=list(BUYING_PROFILE)
    )
    return assigned_df.select("user_id", "label", "segment", "distance")


def _buying_profile_columns() -> list[Column]:
    return [
        F.expr(expression).alias(name) for name, expression in BUYING_PROFILE.items()
    ]


def _fit_cluster_centres(users_df: DataFrame, k: int) -> list[list[float]]:
    if users_df.isEmpty():
        return []
    features_df = users_df.select(array_to_vector("point").alias("features"))

    def fit(seed: int) -> tuple[float, list[list[float]]]:
        # One initialisation step per centre finds rare points even when most users share a few profiles. Unlike
        # the block solver, the row solver accepts fewer distinct points than centres.
        model = KMeans(
            k=k, seed=seed, initSteps=k, solver="row", maxIter=30, tol=1e-3
        ).fit(features_df)
        return model.summary.trainingCost, sorted(
            centre.tolist() for centre in model.clusterCenters()
        )

    return min(
        run_in_parallel(
            features_df.sparkSession,
            [partial(fit, seed) for seed in range(KMEANS_STARTS)],
        )
    )[1]
