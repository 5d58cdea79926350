"""Finds the next events for each key using window functions instead of a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import hours_between
from forecourt.operators.ranking import partition_by_range
from forecourt.operators.skew import transform_by_key


def with_next_events(events: DataFrame, key: str, kinds: Sequence[str]) -> DataFrame:
    """Aggregate ``(key, event_at, kind)`` events to one row per key and timestamp, with the next event times.

    For each kind, ``is_<kind>`` indicates whether it occurred at that timestamp and ``next_<kind>`` is its
    earliest strictly later timestamp. Events of heavy (skewed) keys are range-partitioned by time and searched
    in parallel. If a range has no next event, the earliest one from the later ranges is used.
    """
    timestamps_by_kind = {
        kind: F.when(F.col(f"is_{kind}"), F.col("event_at")) for kind in kinds
    }

    def group_by_timestamp(df: DataFrame) -> DataFrame:
        kind_flags = (
            F.bool_or(F.col("kind") == kind).alias(f"is_{kind}") for kind in kinds
        )
        return df.groupBy(key, "event_at").agg(*kind_flags)

    def add_next_timestamps(df: DataFrame, *partition_cols: str) -> DataFrame:
        following_window = _following_rows_window(partition_cols, "event_at")
        return df.withColumns(
            {
                f"next_{kind}": F.min(timestamp).over(following_window)
                for kind, timestamp in timestamps_by_kind.items()
            }
        )

    def add_next_timestamps_by_range(df: DataFrame) -> DataFrame:
        partitioned_df = partition_by_range(group_by_timestamp(df), key, "event_at")
        first_per_range = partitioned_df.groupBy(key, "_range").agg(
            *(
                F.min(timestamp).alias(kind)
                for kind, timestamp in timestamps_by_kind.items()
            )
        )
        first_in_later_ranges = F.struct(
            *(
                F.min(kind).over(_following_rows_window([key], "_range")).alias(kind)
                for kind in kinds
            )
        )
        return (
            add_next_timestamps(partitioned_df, key, "_range")
            .join(
                first_per_range.select(
                    key, "_range", first_in_later_ranges.alias("ahead")
                ),
                [key, "_range"],
            )
            .withColumns(
                {
                    f"next_{kind}": F.coalesce(f"next_{kind}", f"ahead.{kind}")
                    for kind in kinds
                }
            )
            .drop("_range", "ahead")
        )

    valid_events = events.select(key, "event_at", "kind").dropna()
    return transform_by_key(
        valid_events,
        key,
        lambda df: add_next_timestamps(group_by_timestamp(df), key),
        add_next_timestamps_by_range,
    )


def sends_with_first_open(emails: DataFrame, within_hours: int) -> DataFrame:
    """Return ``(contact_key, sent_at, hours_to_open)`` per distinct send, with null hours if it was not opened.

    An open is attributed to the contact's latest send at or before it, if at most ``within_hours`` have passed.
    """
    sends = with_next_events(emails, "contact_key", ["sent", "open"]).filter("is_sent")
    opened_at = F.expr("if(is_open, event_at, next_open)")
    hours_to_open = hours_between(F.col("event_at"), opened_at)
    is_before_next_send = F.col("next_sent").isNull() | (opened_at < F.col("next_sent"))
    is_in_attribution_window = opened_at <= F.col("event_at") + F.expr(
        f"INTERVAL {within_hours} HOURS"
    )
    return sends.select(
        "contact_key",
        F.col("event_at").alias("sent_at"),
        F.when(is_before_next_send & is_in_attribution_window, hours_to_open).alias(
            "hours_to_open"
        ),
    )


def open_conversions(events: DataFrame, within_hours: int) -> DataFrame:
    """Return ``(user_id, opened_at, converted_at)`` per ``open`` followed by an ``activity`` in ``within_hours``."""
    timeline = with_next_events(events, "user_id", ["open", "activity"])
    converted_opens = timeline.filter(
        f"is_open AND next_activity <= event_at + INTERVAL {within_hours} HOURS"
    )
    return converted_opens.selectExpr(
        "user_id", "event_at AS opened_at", "next_activity AS converted_at"
    )


def _following_rows_window(partition_cols: Sequence[str], order_col: str) -> WindowSpec:
    # Sort descending so that later rows form an expanding window frame, which Spark evaluates in linear time.
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
