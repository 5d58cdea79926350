"""Feature profiling, drift and correlation. Medians, bin boundaries and ranks are exact."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.operators.facts import union_by_name
from forecourt.operators.ranking import (
    unpivot_features,
    rank_feature_values,
    value_counts,
    with_quantile_bin,
)
from forecourt.operators.skew import salted_join
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, literal_frame, materialize
from forecourt.sources import Source

# Lower bound on a bin's share, so that an empty bin does not make the population stability index infinite.
MIN_BIN_SHARE = 0.0001


def feature_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count, range, mean, standard deviation and median of every numeric feature per population.

    ``train_1`` and ``train_0`` are the training users who did and did not activate; ``score`` is the scoring
    set.
    """
    users = _union_populations(Programme(spark, source, settings))
    summary = (
        unpivot_features(users, settings.numeric_features, "population")
        .groupBy("population", "feature")
        .agg(
            F.count("value").alias("value_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
    )
    # The median is the mean of the one or two values whose cumulative count range includes the midpoint.
    medians = (
        rank_feature_values(
            value_counts(users, settings.numeric_features, "population"), "population"
        )
        .filter("2 * before <= total AND total <= 2 * (before + rows)")
        .groupBy("population", "feature")
        .agg(F.avg("value").alias("median_value"))
    )
    return summary.join(medians, ["population", "feature"], "left")


def feature_drift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between the training and scoring sets.

    Numeric features are binned at the training set's quantiles. Each payment group, and null, gets its own
    bin. Values above about 0.25 usually indicate significant drift. ``psi`` is null if either set is empty.
    """
    users = _union_populations(Programme(spark, source, settings)).withColumn(
        "training", F.expr("population != 'score'")
    )
    counts = value_counts(users, settings.numeric_features, "training")
    binned = union_by_name(
        with_quantile_bin(counts, counts.filter("training"), bins),
        users.selectExpr(
            "training", "'payment_group' AS feature", "payment_group", "1L AS rows"
        ),
    )
    bin_counts = binned.groupBy("feature", "bin", "payment_group").agg(
        F.expr("sum(if(training, rows, 0))").alias("trained"),
        F.expr("sum(if(training, 0, rows))").alias("scored"),
    )
    training_count, scoring_count = users.selectExpr(
        "count_if(training)", "count_if(NOT training)"
    ).first()
    psi = F.lit(None).cast("double")
    if training_count and scoring_count:
        training_share = F.greatest(
            F.col("trained") / training_count, F.lit(MIN_BIN_SHARE)
        )
        scoring_share = F.greatest(
            F.col("scored") / scoring_count, F.lit(MIN_BIN_SHARE)
        )
        psi = F.sum(
            (scoring_share - training_share) * F.log(scoring_share / training_share)
        )
    drift = bin_counts.groupBy("feature").agg(
        F.count("*").cast("int").alias("bin_count"), psi.alias("psi")
    )
    all_features = literal_frame(
        spark, [(name,) for name in settings.features], "feature string"
    )
    return all_features.join(drift, "feature", "left").fillna({"bin_count": 0})


def activation_rate_by_feature_bin(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    bins: int = 10,
) -> DataFrame:
    """Compute the training set's activation rate and lift over the overall rate per feature and quantile bin."""
    training = materialize(Programme(spark, source, settings).training_set())
    counts = value_counts(training, settings.numeric_features, "label")
    bin_stats = (
        with_quantile_bin(counts, counts, bins)
        .groupBy("feature", "bin")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("rows").alias("user_count"),
            F.expr("sum(rows * label)").alias("positives"),
        )
    )
    by_feature = Window.partitionBy("feature")
    rate = F.col("positives") / F.col("user_count")
    overall_rate = F.sum("positives").over(by_feature) / F.sum("user_count").over(
        by_feature
    )
    return bin_stats.withColumns(
        {"activation_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def feature_correlations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise Pearson and rank correlations among the training set's label and numeric features."""
    training = materialize(Programme(spark, source, settings).training_set())
    return compute_correlations(training, ["label", *settings.numeric_features])


def compute_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Correlate each pair of columns over the rows where both are non-null. Expects one row per ``user_id``.

    Each column is ranked over all its own values, with ties assigned their average rank. A correlation is null
    if either column is constant.
    """
    names = sorted(columns)
    ranks = rank_feature_values(value_counts(df, names)).selectExpr(
        "feature", "value", "before + (rows + 1) / 2 AS rank"
    )
    ranked = salted_join(
        unpivot_features(df, names, "user_id"), ranks, ["feature", "value"]
    )

    def pivot_to_array(measure: str) -> Column:
        return F.expr(
            "array({})".format(
                ", ".join(f"max(if(feature = '{n}', {measure}, NULL))" for n in names)
            )
        )

    users = ranked.groupBy("user_id").agg(
        pivot_to_array("value").alias("value"), pivot_to_array("rank").alias("rank")
    )

    # The list of column pairs is fixed, and partial aggregation keeps only one buffer per pair in each task.
    pairs = list(combinations(range(len(names)), 2))
    exploded_pairs = F.inline(
        F.expr("array({})".format(", ".join(f"({a} AS a, {b} AS b)" for a, b in pairs)))
    )
    correlations = (
        users.select("value", "rank", exploded_pairs)
        .filter("value[a] IS NOT NULL AND value[b] IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pair_count"),
            _pearson(F.expr("value[a]"), F.expr("value[b]")).alias("pearson"),
            _pearson(F.expr("rank[a]"), F.expr("rank[b]")).alias("rank_correlation"),
        )
    )
    pair_rows = [(a, b, names[a], names[b]) for a, b in pairs]
    pair_names = literal_frame(
        df.sparkSession, pair_rows, "a int, b int, feature_a string, feature_b string"
    )
    return (
        pair_names.join(correlations, ["a", "b"], "left")
        .fillna({"pair_count": 0})
        .drop("a", "b")
    )


def _pearson(x: Column, y: Column) -> Column:
    # Detect constant columns with min/max, since merged partial variances of a constant may not be exactly 0.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))


def _union_populations(programme: Programme) -> DataFrame:
    programme.sources.check()
    training, scoring = run_in_parallel(
        programme.spark, [programme.training_set, programme.scoring_set]
    )
    training = training.withColumn("population", F.expr("concat('train_', label)"))
    return materialize(
        union_by_name(training, scoring.withColumn("population", F.lit("score")))
    )
