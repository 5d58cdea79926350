"""Points, email and app-view features, aggregated over all events before ``t0`` with no lower bound.

Facts are pre-aggregated by key and day, so even the most active account, email contact or device
contributes at most one row per calendar day to a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.config import ONE_DAY, SourceCodes
from forecourt.functions.arithmetic import flag, sum_columns
from forecourt.operators.cohorts import ANCHOR, Cohort
from forecourt.operators.identity import resolve_totals
from forecourt.operators.shuffles import repartition_by_key, estimate_task_count


def points_balance(ledger: DataFrame, cohort: Cohort) -> DataFrame:
    """Return ``(user_id, t0, points)``, the net ledger balance before ``t0`` (null if all amounts are null)."""
    measures = {"points": F.col("amount")}
    daily_totals = _daily_totals(ledger, "user_id", "entry_date", measures, cohort)
    num_partitions = _get_join_partition_count(ledger, cohort)
    anchors = repartition_by_key(
        cohort.members.select(*ANCHOR), num_partitions, "user_id"
    )
    return _totals_before_anchor(
        anchors.join(
            repartition_by_key(daily_totals, num_partitions, "user_id"), "user_id"
        ),
        measures,
    )


def email_engagement(emails: DataFrame, links: DataFrame, cohort: Cohort) -> DataFrame:
    """Return ``(user_id, t0, emails_sent, emails_opened)`` for members with any email event before ``t0``."""
    return _aggregate_linked_events(
        emails, links, "contact_key", "event_on", email_measures(), cohort
    )


def app_view_counts(
    views: DataFrame, links: DataFrame, cohort: Cohort, codes: SourceCodes
) -> DataFrame:
    """Compute ``<topic>_views`` and ``saw_<topic>`` for members with any view before ``t0``.

    A view counts towards every topic that its event name matches.
    """
    event_name = F.col("event_name")
    measures = {
        f"{topic}_views": flag(event_name.contains(keyword))
        for topic, keyword in codes.view_topics.items()
    }
    counts = _aggregate_linked_events(
        views, links, "device_id", "event_date", measures, cohort
    )
    return counts.withColumns(
        {
            f"saw_{topic}": flag(F.col(f"{topic}_views") > 0)
            for topic in codes.view_topics
        }
    )


def email_measures() -> dict[str, Column]:
    """Return the per-event expressions that sum to the sent and opened counts."""
    return {
        "emails_sent": F.expr("int(kind = 'sent')"),
        "emails_opened": F.expr("int(kind = 'open')"),
    }


def _aggregate_linked_events(
    events: DataFrame,
    links: DataFrame,
    join_key: str,
    date_col: str,
    measures: Mapping[str, Column],
    cohort: Cohort,
) -> DataFrame:
    daily_totals = _daily_totals(events, join_key, date_col, measures, cohort)
    resolved_totals = resolve_totals(
        daily_totals,
        links,
        join_key,
        cohort.members.select(*ANCHOR),
        tasks=_get_join_partition_count(events, cohort),
    )
    return _totals_before_anchor(resolved_totals, measures)


def _get_join_partition_count(facts: DataFrame, cohort: Cohort) -> int | None:
    """Estimate the join's partition count.

    Returns None for a single anchor date: each key has one total, so the join reuses the aggregation's partitioning.
    """
    return (
        None
        if cohort.first_t0 == cohort.last_t0
        else estimate_task_count(facts, cohort.members)
    )


def _daily_totals(
    facts: DataFrame,
    key: str,
    date_col: str,
    measures: Mapping[str, Column],
    cohort: Cohort,
) -> DataFrame:
    return (
        facts.filter(F.col(date_col) < cohort.last_t0)
        .groupBy(key, _collapse_early_days(date_col, cohort).alias("day"))
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
    )


def _collapse_early_days(date_col: str, cohort: Cohort) -> Column:
    """Map all dates before the cohort's earliest anchor to one date, since they precede every member's ``t0``.

    With a single anchor date the result is a constant, so the aggregation shares its shuffle with the next join.
    """
    if cohort.first_t0 is None:
        return F.col(date_col)
    day_before_first_t0 = F.lit(cohort.first_t0 - ONE_DAY)
    return (
        day_before_first_t0
        if cohort.first_t0 == cohort.last_t0
        else F.greatest(date_col, day_before_first_t0)
    )


def _totals_before_anchor(
    daily_totals: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    return daily_totals.filter("day < t0").groupBy(*ANCHOR).agg(*sum_columns(*measures))
