"""Staging jobs that clean raw tables into row-level facts for feature computation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, SourceCodes, Settings
from forecourt.functions.arithmetic import sum_money
from forecourt.functions.codes import merchant_category, is_in_scope
from forecourt.functions.dates import month_label, week_start
from forecourt.operators import history, identity, purchases
from forecourt.operators.facts import filter_date_range, union_by_name
from forecourt.operators.shuffles import estimate_task_count
from forecourt.programme import Programme
from forecourt.runtime import materialize, resolve_output_folder
from forecourt.sources import Source, Sources, StoredTable

PREFIXED_KEY_TABLES = ("purchases", "app_activity", "points_ledger")

_PURCHASE_COLUMNS = [
    "tx_id",
    "tx_date",
    "tx_at",
    "category",
    "site",
    "payment_method",
    "amount",
]
_EMAIL_COLUMNS = ["kind", "contact_key", "event_on"]
_REJECTED_STATUSES = ("out_of_scope", "no_user_key", "bad_user_key", "no_date")


def normalize_user_keys(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return each distinct raw user key per fact table, with its row count and parsed user id.

    A malformed key gets a null id, or raises ``MalformedKeyError`` if ``strict`` is set.
    """
    sources = Sources(spark, source, settings.names)
    sources.check(*PREFIXED_KEY_TABLES)
    key_dfs = [
        sources[name].select(F.lit(name).alias("source_table"), "user_key")
        for name in PREFIXED_KEY_TABLES
    ]
    key_counts = (
        union_by_name(*key_dfs)
        .filter("user_key IS NOT NULL")
        .groupBy("source_table", "user_key")
        .count()
    )
    parsed_keys = identity.with_user_id(key_counts, settings.codes)
    if strict:
        parsed_keys = materialize(parsed_keys)
        malformed = parsed_keys.filter("user_id IS NULL").first()
        if malformed:
            raise identity.MalformedKeyError(
                f"malformed key {malformed.user_key!r} in {malformed.source_table}"
            )
    return parsed_keys.selectExpr(
        "source_table", "user_key", "user_id", "count AS row_count"
    )


def scoped_transactions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return training-period consumer purchases categorized as fuel or store, including those without a user id."""
    period = settings.training
    purchases_df = Programme(spark, source, settings).keyed("purchases")
    return filter_date_range(
        purchases_df, "tx_date", period.history_from, period.cutoff
    ).select("user_id", *_PURCHASE_COLUMNS)


def purchase_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the days since the same key's previous purchase for each training-period consumer purchase."""
    period = settings.training
    purchases_df = Programme(spark, source, settings).purchases
    return purchases.purchase_gaps(
        filter_date_range(purchases_df, "tx_date", period.history_from, period.cutoff)
    )


def history_before_anchor(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each training user's consumer purchases before their anchor date."""
    programme = Programme(spark, source, settings)
    purchases_df = programme.purchases.select("user_id", *_PURCHASE_COLUMNS)
    history_df = history.history_before_anchor(
        purchases_df, programme.training_cohort()
    )
    return history_df.select("user_id", "t0", *_PURCHASE_COLUMNS)


def email_events(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the union of sends and opens before the training cutoff, with lower-cased contact keys."""
    return _training_emails(Programme(spark, source, settings))


def resolve_contacts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute email events before the training cutoff to users, once per contact link."""
    programme = Programme(spark, source, settings)
    resolved_df = identity.resolve_user_ids(
        _training_emails(programme), programme.contact_links, "contact_key"
    )
    return resolved_df.select("user_id", *_EMAIL_COLUMNS)


def resolve_devices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute all app events to users, once per device link."""
    programme = Programme(spark, source, settings)
    events = programme.sources["app_events"].drop("loaded_at")
    return identity.resolve_user_ids(
        events, programme.device_links, "device_id"
    ).select("user_id", *events.columns)


def validated_purchase_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Validate and load raw purchases, quarantine invalid rows, and return monthly reconciliation totals.

    Valid rows are written to ``<output>/purchases`` with ``user_id`` and ``category``, partitioned by month.
    Invalid rows are written unchanged to ``<output>/quarantine`` with the rejection reason. Out-of-scope rows are
    only counted. The source is scanned once, a rerun overwrites both tables, and totals come from the written rows.
    """
    folder = resolve_output_folder(spark, output, "purchase_load")
    validated_table = StoredTable(spark, f"{folder}/purchases", partition_by="tx_month")
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")

    raw_df = Sources(spark, source, settings.names)["purchases"]
    # Rejected rows store their status in the month partition column until they are split out.
    status = F.col("tx_month").alias("status")
    # Cluster a large source by week. Rejected rows are clustered by day because each status spans all months.
    period = F.when(
        F.col("tx_month").isin(*_REJECTED_STATUSES), F.col("tx_date")
    ).otherwise(week_start(F.col("tx_date")))
    classified_df = validated_table.clustered(
        _classify_purchases(raw_df, settings.codes),
        within=period if estimate_task_count(raw_df) else None,
    )
    with validated_table.replacing(classified_df, _REJECTED_STATUSES) as rejected_df:
        quarantine_table.replace(
            rejected_df.select(*raw_df.columns, status).filter(
                "status != 'out_of_scope'"
            )
        )
        rejected_totals = materialize(_monthly_totals(rejected_df, status))
    return _monthly_totals(
        validated_table.read(), F.lit("loaded").alias("status")
    ).union(rejected_totals)


def _classify_purchases(raw_df: DataFrame, codes: SourceCodes) -> DataFrame:
    """Set ``tx_month`` to the month or rejection status. Out-of-scope rows keep only the values needed for totals."""
    in_scope = is_in_scope(codes).eqNullSafe(True)
    reconciliation_columns = ("tx_date", "amount")
    columns = (
        (
            F.col(name)
            if name in reconciliation_columns
            else F.when(in_scope, F.col(name)).alias(name)
        )
        for name in raw_df.columns
    )
    month_or_status = (
        F.when(~F.col("in_scope"), "out_of_scope")
        .when(F.col("user_key").isNull(), "no_user_key")
        .when(F.col("user_id").isNull(), "bad_user_key")
        .when(F.col("tx_date").isNull(), "no_date")
        .otherwise(month_label(F.col("tx_date")))
    )
    keyed_df = identity.with_user_id(
        raw_df.select(*columns, in_scope.alias("in_scope")), codes
    )
    derived_columns = {
        "category": merchant_category(F.col("merchant"), codes),
        "tx_month": month_or_status,
    }
    return keyed_df.withColumns(derived_columns).drop("in_scope")


def _monthly_totals(df: DataFrame, status: Column) -> DataFrame:
    tx_month = F.coalesce(month_label(F.col("tx_date")), F.lit("none")).alias(
        "tx_month"
    )
    aggregates = F.count("*").alias("row_count"), sum_money("amount").alias(
        "amount_total"
    )
    return (
        df.select(tx_month, status, "amount")
        .groupBy("tx_month", "status")
        .agg(*aggregates)
    )


def _training_emails(programme: Programme) -> DataFrame:
    return filter_date_range(
        programme.emails, "event_at", end=programme.settings.training.cutoff
    ).select(*_EMAIL_COLUMNS)
