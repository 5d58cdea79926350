"""Streaming aggregations of points, email engagement and app views.

Email and view events are pre-aggregated by key in each micro-batch before joining to the link tables, because
joining the raw stream would send all events for a hot key to one task. The link tables are a snapshot taken at
job start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import sum_money, sum_columns
from forecourt.functions.dates import week_start
from forecourt.operators.engagement import email_measures
from forecourt.operators.facts import filter_date_range
from forecourt.operators.identity import resolve_totals
from forecourt.programme import Programme
from forecourt.sources import Source
from forecourt.streaming.runner import (
    MicroBatch,
    Pace,
    job_folder,
    run_streaming_upsert,
)


def stream_points_balance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each user's points earned, points redeemed and balance from the ledger stream."""
    streams = Programme(spark, source, settings).streaming(
        "points_ledger", files_per_batch=pace.files_per_batch
    )
    amount = F.col("amount")
    balances_df = streams.ledger.groupBy("user_id").agg(
        sum_money(F.when(amount > 0, amount)).alias("earned"),
        sum_money(F.when(amount < 0, -amount)).alias("redeemed"),
        sum_money(amount).alias("points"),
        F.max("entry_date").alias("last_entry_date"),
    )
    folder = job_folder(spark, output, "live_points", settings.describe("codes"))
    return run_streaming_upsert(balances_df, folder, ["user_id"], pace)


def stream_email_engagement(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count emails sent and opened per user and week (Monday to Sunday) from the send and open streams."""
    programme = Programme(spark, source, settings)
    streams = programme.streaming(
        "email_sends", "email_opens", files_per_batch=pace.files_per_batch
    )
    links_df = programme.contact_links
    key_cols = ["user_id", "week_start"]
    measures = email_measures()

    def merge_totals(batch: MicroBatch) -> DataFrame:
        contact_totals_df = batch.rows.groupBy("contact_key", "week_start").agg(
            *sum_columns(*measures)
        )
        user_totals_df = resolve_totals(
            contact_totals_df, batch.partners_in(links_df, "contact_key"), "contact_key"
        )
        return batch.merged_with_result(
            user_totals_df, key_cols, sum_columns(*measures)
        )

    events_df = filter_date_range(streams.emails, "event_on").withColumns(
        {"week_start": week_start(F.col("event_on")), **measures}
    )
    folder = job_folder(spark, output, "live_emails", settings.describe("codes"))
    return run_streaming_upsert(
        events_df.select("contact_key", "week_start", *measures),
        folder,
        key_cols,
        pace,
        merge_totals,
    )


def stream_app_views(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the offer view count and the first and last view dates per user and topic."""
    programme = Programme(spark, source, settings)
    streams = programme.streaming("app_events", files_per_batch=pace.files_per_batch)
    links_df = programme.device_links
    key_cols = ["user_id", "topic"]
    agg_exprs = [
        F.sum("view_count").alias("view_count"),
        F.min("first_seen_on").alias("first_seen_on"),
        F.max("last_seen_on").alias("last_seen_on"),
    ]

    def merge_totals(batch: MicroBatch) -> DataFrame:
        device_totals_df = batch.rows.groupBy("device_id", "topic").agg(*agg_exprs)
        user_totals_df = resolve_totals(
            device_totals_df, batch.partners_in(links_df, "device_id"), "device_id"
        )
        return batch.merged_with_result(user_totals_df, key_cols, agg_exprs)

    topics = [
        F.when(F.col("event_name").contains(text), topic)
        for topic, text in settings.codes.view_topics.items()
    ]
    views_df = filter_date_range(streams.views, "event_date").select(
        "device_id",
        F.explode(F.array_compact(F.array(*topics))).alias("topic"),
        F.lit(1).alias("view_count"),
        F.col("event_date").alias("first_seen_on"),
        F.col("event_date").alias("last_seen_on"),
    )
    folder = job_folder(spark, output, "live_views", settings.describe("codes"))
    return run_streaming_upsert(views_df, folder, key_cols, pace, merge_totals)
