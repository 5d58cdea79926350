"""Point-in-time join of purchases to a cohort.

A member's *history* is every purchase dated in ``[purchases_from, t0)``. Unlike an as-of join, this keeps
all matching rows. The filter uses ``tx_date`` only and ignores the time of day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.cohorts import Cohort
from forecourt.operators.facts import filter_date_range
from forecourt.operators.shuffles import repartition_by_key, estimate_task_count
from forecourt.operators.skew import HeavyKeys, find_heavy_keys, is_heavy, salted_join
from forecourt.runtime import has_small_input

Summary = Callable[[DataFrame], DataFrame]

_IN_WINDOW = "tx_date >= purchases_from AND tx_date < t0"

# Estimated fan-out with multiple anchors: a purchase yields one row per window it falls in, though many fall in none.
_WINDOWS_PER_PURCHASE = 2


def history_before_anchor(purchases: DataFrame, cohort: Cohort) -> DataFrame:
    """Return each member's unaggregated purchase history with the member's ``t0`` and ``label``."""
    return salted_join(*_prepare_join_inputs(purchases, cohort), ["user_id"]).filter(
        _IN_WINDOW
    )


def summarise_history(
    purchases: DataFrame,
    cohort: Cohort,
    summary_fn: Summary,
    heavy_summary_fn: Summary | None = None,
) -> DataFrame:
    """Aggregate the history with ``summary_fn``, whose grouping and window keys are ``user_id`` plus other columns."""
    return join_per_user(
        *_prepare_join_inputs(purchases, cohort),
        lambda df: summary_fn(df.filter(_IN_WINDOW)),
        lambda df: (heavy_summary_fn or summary_fn)(df.filter(_IN_WINDOW)),
        heavy=cohort.heavy_buyers,
        several_anchors=cohort.has_several_anchors,
        copies=_WINDOWS_PER_PURCHASE if cohort.has_several_anchors else 1,
    )


def join_per_user(
    facts: DataFrame,
    anchors: DataFrame,
    summary_fn: Summary,
    heavy_summary_fn: Summary | None = None,
    *,
    heavy: HeavyKeys | None = None,
    several_anchors: bool = True,
    copies: int = 1,
) -> DataFrame:
    """Join facts to anchors (one row per user and anchor date) and aggregate each user's rows.

    Facts of regular users are shuffled once: the join and every aggregation step reuse that partitioning.
    Facts of heavy (skewed) users are broadcast-joined, and each aggregation step then shuffles them by its
    own, finer-grained key. The broadcast has at most ``MAX_HEAVY_KEYS`` rows per anchor date.

    The partition count scales with the size of the facts times ``copies``, the estimated fan-out per fact row.
    """
    num_partitions = estimate_task_count(facts, copies=copies)

    def join_anchors(df: DataFrame) -> DataFrame:
        if num_partitions:
            filtered_df = (
                df.join(anchors, "user_id", "left_semi")
                if has_small_input(anchors)
                else df
            )
            return repartition_by_key(filtered_df, num_partitions, "user_id").join(
                repartition_by_key(anchors, num_partitions, "user_id"), "user_id"
            )
        if not several_anchors:
            return df.join(anchors, "user_id").repartition("user_id")
        # Repartition before the join so each fact is shuffled once instead of once per anchor.
        return (
            df.join(anchors, "user_id", "left_semi")
            .repartition("user_id")
            .join(anchors, "user_id")
        )

    heavy = (
        find_heavy_keys(facts, "user_id", tasks=num_partitions)
        if heavy is None
        else heavy
    )
    if not heavy:
        return summary_fn(join_anchors(facts))
    is_heavy_user = is_heavy(heavy, "user_id")
    regular_df = join_anchors(facts.filter(~is_heavy_user))
    heavy_df = facts.filter(is_heavy_user).join(
        F.broadcast(anchors.filter(is_heavy_user)), "user_id"
    )
    return summary_fn(regular_df).unionByName(
        (heavy_summary_fn or summary_fn)(heavy_df)
    )


def _prepare_join_inputs(
    purchases: DataFrame, cohort: Cohort
) -> tuple[DataFrame, DataFrame]:
    """Return the purchases within the cohort's overall date range and each member's lookback window."""
    members = (
        cohort.members if has_small_input(purchases) else cohort.materialized().members
    )
    lookback_windows = members.select("user_id", "t0", "label", "purchases_from")
    return (
        filter_date_range(purchases, "tx_date", cohort.purchases_from, cohort.last_t0),
        lookback_windows,
    )
