"""Streaming jobs for app activation labels and email open conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, ONE_DAY, Settings
from forecourt.functions.dates import to_calendar_date, month_label, week_start
from forecourt.operators.facts import filter_date_range, union_by_name
from forecourt.operators.identity import resolve_user_ids
from forecourt.operators.sequences import open_conversions
from forecourt.operators.skew import lookup_join
from forecourt.programme import Programme
from forecourt.runtime import materialize, materialize_as_table
from forecourt.sources import Source
from forecourt.streaming.runner import (
    MicroBatch,
    Pace,
    job_folder,
    run_streaming_upsert,
)

CONVERSION_WINDOW_HOURS = 7 * 24


def stream_outcome_labels(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Label users who first activate in the outcome period, retracting the label if late data predates the period."""
    period = settings.outcome
    streams = Programme(spark, source, settings).streaming(
        "app_activity", files_per_batch=pace.files_per_batch
    )
    is_before_period = F.col("activated_on") < period.first_day

    def get_label_changes(batch: MicroBatch) -> DataFrame:
        if not batch.table().exists:
            return batch.rows.filter(~is_before_period)
        updates_df = materialize(batch.rows)
        existing_df = batch.earlier_rows(updates_df.select("user_id")).selectExpr(
            "user_id", "true AS listed"
        )
        return (
            updates_df.join(existing_df, "user_id", "left")
            .filter(~is_before_period | F.col("listed"))
            .drop("listed")
        )

    activations_df = streams.activations(before=period.last_day + ONE_DAY).withColumn(
        "outcome", F.lit(1)
    )
    folder = job_folder(
        spark, output, "live_outcomes", settings.describe("codes", "outcome")
    )
    return run_streaming_upsert(
        activations_df,
        folder,
        ["user_id"],
        pace,
        get_label_changes,
        deleted=is_before_period,
    )


def stream_open_conversions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match each streamed email open to the user's first app transaction in the following seven days.

    Events on either side may arrive out of order and arbitrarily late. A stream-stream join would pair all of a
    user's opens with all their transactions, so both are persisted in ``<output>/events`` instead, and each
    micro-batch reprocesses only the weeks around its own events.
    """
    programme = Programme(spark, source, settings)
    streams = programme.streaming(
        "email_opens", "app_activity", files_per_batch=pace.files_per_batch
    )
    links_df = materialize_as_table(programme.contact_links.distinct())
    week = week_start(to_calendar_date("event_at"))

    def compute_conversions(batch: MicroBatch) -> DataFrame:
        batch_links_df = batch.partners_in(links_df, "contact_key")
        opens_df = resolve_user_ids(
            batch.rows.filter("kind = 'open'").drop("user_id"),
            batch_links_df,
            "contact_key",
        )
        new_events_df = materialize(
            union_by_name(opens_df, batch.rows.filter("kind = 'activity'"))
            .select(
                "user_id",
                "event_at",
                "kind",
                week.alias("week"),
                month_label(week).alias("month"),
            )
            .distinct()
        )
        events_table = batch.table("events", partition_by="month")
        combined_df = new_events_df
        if events_table.exists:
            weeks_df = new_events_df.selectExpr(
                "user_id", "explode(array(week - 7, week, week + 7)) AS week"
            ).distinct()
            months = [
                month
                for (month,) in weeks_df.select(month_label(F.col("week")))
                .distinct()
                .collect()
            ]
            history_df = lookup_join(
                events_table.read(months), weeks_df, "user_id", "week", how="left_semi"
            )
            combined_df = new_events_df.unionByName(materialize(history_df))
        if batch.is_new_to(events_table):
            events_table.append(
                events_table.clustered(new_events_df), batch=batch.number
            )
        return open_conversions(combined_df, CONVERSION_WINDOW_HOURS)

    events_df = union_by_name(
        filter_date_range(streams.opens, "event_at").select(
            "contact_key", "event_at", "kind"
        ),
        streams.activity.selectExpr(
            "user_id", "activity_at AS event_at", "'activity' AS kind"
        ),
    )
    folder = job_folder(spark, output, "live_conversions", settings.describe("codes"))
    return run_streaming_upsert(
        events_df, folder, ["user_id", "opened_at"], pace, compute_conversions
    )
