"""Joins feature blocks into a wide model dataset and compares two such datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.config import FeatureRules, Settings
from forecourt.operators.cohorts import ANCHOR
from forecourt.operators.shuffles import repartition_by_key, estimate_task_count


def zero_filled_features(settings: Settings) -> list[str]:
    """List the features whose nulls are filled with 0. Category spends, tickets, gaps and shares stay null."""
    total_features = ["points", "spend", "emails_sent", "emails_opened"]
    return [
        *total_features,
        *settings.count_features,
        "cross_sell",
        *settings.view_features,
    ]


def assemble_features(
    members: DataFrame,
    feature_blocks: Iterable[DataFrame],
    columns: Sequence[str],
    zero_filled: Sequence[str],
) -> DataFrame:
    """Left-join feature blocks to members and select ``columns``, filling nulls in ``zero_filled`` with 0.

    Each block must have at most one row per ``(user_id, t0)``.
    """
    num_partitions = estimate_task_count(members, copies=2)
    members = repartition_by_key(members, num_partitions, *ANCHOR)
    for block in feature_blocks:
        members = members.join(
            repartition_by_key(block, num_partitions, *ANCHOR), ANCHOR, "left"
        )
    return members.selectExpr(
        *(
            f"coalesce(`{name}`, 0) AS `{name}`" if name in zero_filled else f"`{name}`"
            for name in columns
        )
    )


def eligible_users(features: DataFrame, rules: FeatureRules) -> DataFrame:
    """Return the rows that meet the model's minimum number of distinct transactions."""
    return features.filter(F.col("tx_count") >= rules.min_transactions)


def compare_datasets(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per user in either dataset, with ``old`` and ``new`` structs (null where the user is absent).

    ``changed`` lists the features that differ, in the order given. The comparison is null-safe.
    """
    old_features = old_df.select("user_id", F.struct(*features).alias("old"))
    new_features = new_df.select("user_id", F.struct(*features).alias("new"))
    diff_sql = ", ".join(
        f"if(old.`{name}` <=> new.`{name}`, NULL, '{name}')" for name in features
    )
    return old_features.join(new_features, "user_id", "full").withColumn(
        "changed", F.expr(f"array_compact(array({diff_sql}))")
    )
