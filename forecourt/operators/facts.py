"""Filters and normalizes the raw purchase, email and app logs. Supports batch and streaming DataFrames."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.config import SourceCodes
from forecourt.functions.codes import merchant_category, is_in_scope, is_view
from forecourt.functions.dates import to_calendar_date
from forecourt.operators.identity import with_user_id


def filter_date_range(
    facts: DataFrame, date_col: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return rows dated in ``[start, end)``. Rows with a null date are always dropped."""
    calendar_date = to_calendar_date(date_col)
    condition = F.col(date_col).isNotNull()
    if start is not None:
        condition &= calendar_date >= start
    if end is not None:
        condition &= calendar_date < end
    return facts.filter(condition)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scoped_purchases(purchases: DataFrame, codes: SourceCodes) -> DataFrame:
    """Return consumer purchases of any date with ``category`` and ``user_id`` (null if the key has no id)."""
    in_scope_df = with_user_id(purchases.filter(is_in_scope(codes)), codes)
    return in_scope_df.withColumn(
        "category", merchant_category(F.col("merchant"), codes)
    )


def normalize_email_log(email_log: DataFrame, event_type: str, kind: str) -> DataFrame:
    """Select ``event_type`` rows with a non-null contact key, lower-case the key and tag the rows with ``kind``."""
    return email_log.filter(
        (F.col("event_type") == event_type) & F.col("contact_key").isNotNull()
    ).select(
        F.lit(kind).alias("kind"),
        F.lower("contact_key").alias("contact_key"),
        "event_at",
        to_calendar_date("event_at").alias("event_on"),
        "loaded_at",
    )


def email_events(sends: DataFrame, opens: DataFrame, codes: SourceCodes) -> DataFrame:
    """Union sends and opens, with ``kind`` set to ``sent`` or ``open``. Opens are not matched to sends."""
    return normalize_email_log(sends, codes.sent_type, "sent").unionByName(
        normalize_email_log(opens, codes.open_type, "open")
    )


def filter_offer_views(app_events: DataFrame, codes: SourceCodes) -> DataFrame:
    """Return the app events that are promotion, coupon or catalog views."""
    return app_events.filter(is_view(F.col("event_name"), codes))
