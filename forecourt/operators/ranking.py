"""Exact ranks, quantiles and ROC AUC without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.runtime import materialize


def partition_by_range(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Range-partition rows into similarly sized shuffle partitions and add the ordered partition id as ``_range``."""
    # Range boundaries come from sampling, so materialize the result to give all consumers the same boundaries.
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, its sum over the group.

    ``order_cols`` must be unique within a group. Rows are range-partitioned, and each range's running total
    is offset by the totals of the preceding ranges. Only those totals, one per shuffle partition and group,
    are broadcast, so ``group_cols`` should have low cardinality (feature names, for example).
    """
    partitioned_df = partition_by_range(df, *group_cols, *order_cols)
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(F.broadcast(offsets), [*group_cols, "_range"])
        .withColumn(
            "before", F.col("_offset") + F.sum(weight).over(running_window) - weight
        )
        .drop("_range", "_offset")
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric features to ``(*id_cols, feature, value)``, with one row per input row and feature."""
    numeric_df = df.selectExpr(
        *id_cols, *(f"double(`{name}`) AS `{name}`" for name in features)
    )
    return numeric_df.unpivot(list(id_cols), list(features), "feature", "value")


def value_counts(df: DataFrame, features: Sequence[str], *group_cols: str) -> DataFrame:
    """Count the occurrences of each feature value, including null, as ``(*group_cols, feature, value, rows)``."""
    return (
        unpivot_features(df, features, *group_cols)
        .groupBy(*group_cols, "feature", "value")
        .agg(F.count("*").alias("rows"))
    )


def rank_feature_values(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the non-null ``value_counts`` per group, feature and value, adding ``before`` and ``total`` row counts."""
    merged_counts = (
        counts.filter("value IS NOT NULL")
        .groupBy(*group_cols, "feature", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return with_running_total(
        merged_counts, [*group_cols, "feature"], ["value"], F.col("rows")
    )


def with_quantile_bin(
    counts: DataFrame, reference_counts: DataFrame, num_bins: int
) -> DataFrame:
    """Add ``bin`` to value counts: the number of ``reference_counts`` cut points strictly below the value.

    Cut points are exact quantiles, so equal values share a bin and there may be fewer than ``num_bins`` bins.
    Nulls are assigned to bin -1.
    """
    is_cut_point = F.expr(
        f"exists(sequence(1, {num_bins - 1}), k -> {num_bins} * before < k * total AND k * total <= {num_bins} * (before + rows))"
    )
    cut_points = (
        rank_feature_values(reference_counts)
        .filter(is_cut_point)
        .groupBy("feature")
        .agg(F.collect_list("value").alias("cuts"))
    )
    bin_index = F.expr("size(filter(coalesce(cuts, array()), cut -> cut < value))")
    return (
        counts.join(F.broadcast(cut_points), "feature", "left")
        .withColumn("bin", F.when(F.col("value").isNull(), -1).otherwise(bin_index))
        .drop("cuts")
    )


def area_under_roc(
    scored_df: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ``user_count``, ``positives`` and ``auc`` for each group.

    ``auc`` is the probability that a positive scores higher than a negative, with ties counted as 0.5.
    It is null if either class is missing.
    """
    counts_by_score = scored_df.groupBy(*group_cols, "score").agg(
        F.sum(label_col).alias("positives"),
        F.sum(1 - F.col(label_col)).alias("negatives"),
    )
    return (
        with_running_total(counts_by_score, group_cols, ["score"], F.col("negatives"))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(positives + negatives)").alias("user_count"),
            F.sum("positives").alias("positives"),
            F.try_divide(
                F.expr("sum(positives * (before + negatives / 2))"),
                F.expr("double(sum(positives)) * max(total)"),
            ).alias("auc"),
        )
    )
