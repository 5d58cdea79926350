"""Estimates from Spark's mergeable sketches. Every row is read, but only fixed-size summaries are shuffled."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.dates import to_calendar_date, month_number, month_start
from forecourt.operators.facts import filter_date_range, union_by_name
from forecourt.operators.identity import resolve_totals
from forecourt.programme import Programme
from forecourt.sources import FACT_TABLES, Source, Sources, key_column

# 2**14 registers or entries give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# Bounds the quantile rank error to about 0.07%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

# Bounds the error in a key's count to 0.022% of the table's rows.
TRACKED_KEYS = 10_000

# Top-k sketches are first merged in this many groups, so no single task merges the sketches of every input split.
MERGE_GROUPS = 256


def approx_trailing_buyers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-month windows, for each site and month with purchases."""
    sketches = (
        Programme(spark, source, settings)
        .purchases.filter("site IS NOT NULL")
        .groupBy("site", month_start("tx_date").alias("tx_month"))
        .agg(F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("buyers"))
    )
    by_month = Window.partitionBy("site").orderBy("month")
    trailing_counts = {
        f"buyers_{months}m": F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(by_month.rangeBetween(1 - months, 0))
        )
        for months in settings.rules.trailing_months
    }
    return (
        sketches.withColumn("month", month_number("tx_month"))
        .withColumns(trailing_counts)
        .drop("buyers", "month")
    )


def approx_ticket_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per month and category.

    These show the spread that a mean hides. Amounts are sketched as integer cents, so each estimate is an
    observed amount.
    """
    cents = (F.col("amount") * 100).cast("bigint")
    sketches = (
        Programme(spark, source, settings)
        .keyed("purchases")
        .filter("tx_date IS NOT NULL AND amount IS NOT NULL")
        .groupBy(month_start("tx_date").alias("tx_month"), "category")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("cents"),
        )
    )
    quantiles = {
        f"p{percent}": F.kll_sketch_get_quantile_bigint("cents", F.lit(percent / 100))
        * F.expr("0.01")
        for percent in (50, 90, 99)
    }
    return sketches.withColumns(
        {name: value.cast("decimal(18,2)") for name, value in quantiles.items()}
    ).drop("cents")


def approx_heavy_keys(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find heavy hitters: keys estimated to account for at least ``min_share`` of a fact table.

    Typical examples are house cards, shared mailboxes and demo devices.
    """
    sources = Sources(spark, source, settings.names)
    sources.check(*FACT_TABLES)

    def select_keys(table: str) -> DataFrame:
        column = key_column(table)
        key = F.lower(column) if column == "contact_key" else F.col(column)
        return (
            sources[table]
            .select(F.lit(table).alias("source_table"), key.alias("key"))
            .filter("key IS NOT NULL")
        )

    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_KEYS})"
    return (
        union_by_name(*map(select_keys, FACT_TABLES))
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .groupBy("source_table", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS})").alias("sketch"),
        )
        .groupBy("source_table")
        .agg(F.sum("rows").alias("rows"), F.expr(combine_sql).alias("sketch"))
        .selectExpr(
            "source_table",
            "rows",
            f"inline(approx_top_k_estimate(sketch, {TRACKED_KEYS}))",
        )
        .filter(F.col("count") >= F.col("rows") * min_share)
        .selectExpr("source_table", "item AS key_value", "count AS row_estimate")
    )


def approx_audience_overlap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly audience sizes and pairwise overlap for app payers, buyers, email openers and offer viewers."""
    programme = Programme(spark, source, settings)

    def select_monthly_keys(facts: DataFrame, key: str, date_col: str) -> DataFrame:
        return filter_date_range(facts, date_col).select(
            key, month_start(to_calendar_date(date_col)).alias("month_start")
        )

    def resolve_monthly_users(
        facts: DataFrame, links: DataFrame, key: str, date_col: str
    ) -> DataFrame:
        return resolve_totals(
            select_monthly_keys(facts, key, date_col).distinct(), links, key
        )

    audiences = {
        "app_payers": select_monthly_keys(programme.activity, "user_id", "activity_at"),
        "buyers": select_monthly_keys(programme.purchases, "user_id", "tx_date"),
        "openers": resolve_monthly_users(
            programme.opens, programme.contact_links, "contact_key", "event_on"
        ),
        "viewers": resolve_monthly_users(
            programme.views, programme.device_links, "device_id", "event_date"
        ),
    }
    sketches = (
        union_by_name(
            *(
                users.withColumn("audience", F.lit(name))
                for name, users in audiences.items()
            )
        )
        .groupBy("month_start", "audience")
        .agg(F.theta_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("users"))
        .groupBy("month_start")
        .agg(F.expr("map_from_entries(collect_list((audience, users)))").alias("users"))
    )
    pairs = ", ".join(
        f"('{a}' AS audience_a, '{b}' AS audience_b)"
        for a, b in combinations(sorted(audiences), 2)
    )
    sketch_a = F.expr("users[audience_a]")
    sketch_b = F.expr("users[audience_b]")
    overlap = F.theta_sketch_estimate(F.theta_intersection(sketch_a, sketch_b))
    return (
        sketches.selectExpr("*", f"inline(array({pairs}))")
        .filter(sketch_a.isNotNull() & sketch_b.isNotNull())
        .withColumns(
            {
                "users_a": F.theta_sketch_estimate(sketch_a),
                "users_b": F.theta_sketch_estimate(sketch_b),
            }
        )
        .withColumn("users_both", F.least(overlap, "users_a", "users_b"))
        .drop("users")
    )
