"""Jobs that compute individual training feature groups, before defaults and the eligibility rule are applied.

Use these to inspect or reuse a feature without building the whole dataset. Unless stated otherwise, a job
returns one row per training user with at least one relevant fact row before their anchor date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import DEFAULTS, Settings
from forecourt.operators import engagement
from forecourt.operators.cohorts import Cohort
from forecourt.operators.features import assemble_features
from forecourt.programme import Programme
from forecourt.sources import Source

_SPEND_COLUMNS = ("spend", "spend_fuel", "spend_store")
_TICKET_COLUMNS = ("ticket_fuel", "ticket_store")


def preferred_payment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the payment method with the most distinct transactions, its transaction count and its group."""
    return _build_purchase_block(
        spark, source, settings, "payment_method", "method_tx_count", "payment_group"
    )


def payment_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the group of the preferred payment method. Unmapped methods pass through unchanged."""
    return _build_purchase_block(spark, source, settings, "payment_group")


def transaction_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct transactions overall, per category and per trailing window, plus the categories used."""
    return _build_purchase_block(
        spark,
        source,
        settings,
        *settings.count_features,
        "category_count",
        "cross_sell",
    )


def trailing_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct transactions in calendar-month windows before the anchor date. Both bounds are exclusive."""
    return _build_purchase_block(
        spark, source, settings, *(f"tx_{n}m" for n in settings.rules.trailing_months)
    )


def cross_sell(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the categories each user purchased from and flag users with both fuel and store purchases."""
    return _build_purchase_block(
        spark, source, settings, "category_count", "cross_sell"
    )


def spend_and_ticket(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total spend and average ticket for fuel and store purchases."""
    return _build_purchase_block(
        spark, source, settings, *_SPEND_COLUMNS, *_TICKET_COLUMNS
    )


def spend_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact spend overall and per category, or null where no row has an amount."""
    return _build_purchase_block(spark, source, settings, *_SPEND_COLUMNS)


def average_ticket(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean amount per purchase row by category, rounded half away from zero to a whole unit."""
    return _build_purchase_block(spark, source, settings, *_TICKET_COLUMNS)


def weekend_and_peak_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the shares of each user's purchases made on weekends and during peak hours."""
    return _build_purchase_block(spark, source, settings, "weekend_share", "peak_share")


def weekend_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ratio of weekend rows to rows with a transaction id, to three decimals."""
    return _build_purchase_block(spark, source, settings, "weekend_share")


def peak_share(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ratio of peak-hour rows to rows with a transaction id, to three decimals. Time defaults to midnight."""
    return _build_purchase_block(spark, source, settings, "peak_share")


def purchase_cadence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean number of days between a user's purchase dates, or null if there is only one date."""
    return _build_purchase_block(spark, source, settings, "gap_count", "mean_gap_days")


def points_balance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the loyalty points balance as of the day before the anchor date."""
    programme, cohort = _load_programme_and_cohort(
        spark, source, settings, "points_ledger"
    )
    return engagement.points_balance(programme.ledger, cohort).drop("t0")


def email_engagement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count emails sent and opened before the anchor date. Opens are not matched to sends and may exceed them."""
    programme, cohort = _load_programme_and_cohort(
        spark, source, settings, "email_sends", "email_opens", "contacts"
    )
    return engagement.email_engagement(
        programme.emails, programme.contact_links, cohort
    ).drop("t0")


def app_view_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-topic counts and flags of offer views before the anchor date, for every training user."""
    topics = sorted(settings.codes.view_topics)
    columns = [f"{topic}_views" for topic in topics] + [
        f"saw_{topic}" for topic in topics
    ]
    return _build_view_block(spark, source, settings, *columns)


def app_view_flags(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each topic was viewed before the anchor date, for every training user."""
    return _build_view_block(spark, source, settings, *settings.view_features)


def _load_programme_and_cohort(
    spark: SparkSession, source: Source, settings: Settings, *tables: str
) -> tuple[Programme, Cohort]:
    programme = Programme(spark, source, settings)
    programme.sources.check("users", "app_activity", *tables)
    return programme, programme.training_cohort()


def _build_purchase_block(
    spark: SparkSession, source: Source, settings: Settings, *columns: str
) -> DataFrame:
    programme, cohort = _load_programme_and_cohort(spark, source, settings, "purchases")
    return programme.purchase_features(cohort).select("user_id", *columns)


def _build_view_block(
    spark: SparkSession, source: Source, settings: Settings, *columns: str
) -> DataFrame:
    programme, cohort = _load_programme_and_cohort(
        spark, source, settings, "app_events", "devices"
    )
    cohort = cohort.materialized()
    view_counts_df = engagement.app_view_counts(
        programme.views, programme.device_links, cohort, settings.codes
    )
    return assemble_features(
        cohort.members, [view_counts_df], ["user_id", *columns], zero_filled=columns
    )
