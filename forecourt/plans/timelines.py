"""Per-user time series.

To limit skew, facts for high-volume users, such as house cards, are pre-aggregated by day before any window
function runs, so their window partitions hold at most one row per calendar day.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import (
    MONEY_TYPE,
    sum_money,
    zero_if_null,
    sum_columns,
)
from forecourt.functions.dates import (
    to_calendar_date,
    follows_within_days,
    trailing_window_exit,
)
from forecourt.operators.engagement import email_measures
from forecourt.operators.facts import filter_date_range, union_by_name
from forecourt.operators.history import join_per_user
from forecourt.operators.identity import resolve_totals
from forecourt.operators.shuffles import estimate_task_count
from forecourt.programme import Programme
from forecourt.runtime import materialize_as_table
from forecourt.sources import Source

# Per-user running metrics, each mapped to the aggregate function that combines its deltas.
_RUNNING_AGGREGATES = {
    "tx_1m": F.sum,
    "tx_3m": F.sum,
    "spend_3m": F.sum,
    "points": F.sum,
    "bought_on": F.max,
    "emailed_on": F.max,
}


def points_balance_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the points ledger into per-user balance intervals for point-in-time lookups.

    A row's ``balance`` is the points feature for anchors after ``entry_date``, up to ``next_entry_date``.
    """
    ledger = Programme(spark, source, settings).ledger
    user_window = Window.partitionBy("user_id").orderBy("entry_date")
    daily_points = ledger.groupBy("user_id", "entry_date").agg(
        sum_money("amount").alias("net_points")
    )
    return daily_points.withColumns(
        {
            "balance": F.sum("net_points").over(user_window),
            "next_entry_date": F.lead("entry_date").over(user_window),
        }
    )


def user_daily_timeline(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchases, points, emails, views and app transactions by registered user and day."""
    programme = Programme(spark, source, settings)
    programme.sources.check()

    def aggregate_daily(
        facts: DataFrame, key_column: str, date_column: str, **aggregates: Column
    ) -> DataFrame:
        grouped = filter_date_range(facts, date_column).groupBy(
            key_column, to_calendar_date(date_column).alias("fact_date")
        )
        return grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))

    email_aggregates = {name: F.sum(value) for name, value in email_measures().items()}
    emails = aggregate_daily(
        programme.emails, "contact_key", "event_on", **email_aggregates
    )
    views = aggregate_daily(
        programme.views, "device_id", "event_date", app_views=F.count("*")
    )
    direct_facts = union_by_name(
        programme.purchases.selectExpr(
            "user_id", "tx_date AS fact_date", "tx_id", "amount AS spend"
        ),
        programme.ledger.selectExpr(
            "user_id", "entry_date AS fact_date", "amount AS net_points"
        ),
        programme.activity.selectExpr(
            "user_id", "date(activity_at) AS fact_date", "1 AS app_transactions"
        ),
    )
    linked_facts = union_by_name(
        resolve_totals(
            emails,
            programme.contact_links,
            "contact_key",
            tasks=estimate_task_count(emails),
        ).drop("contact_key"),
        resolve_totals(
            views, programme.device_links, "device_id", tasks=estimate_task_count(views)
        ).drop("device_id"),
    )

    def build_timeline(facts: DataFrame) -> DataFrame:
        count_columns = (
            "emails_sent",
            "emails_opened",
            "app_views",
            "app_transactions",
        )
        return facts.groupBy("user_id", "fact_date").agg(
            F.count_distinct("tx_id").alias("tx_count"),
            sum_money("spend").alias("spend"),
            sum_money("net_points").alias("net_points"),
            *(zero_if_null(F.sum(name)).alias(name) for name in count_columns),
        )

    # Materialize the link joins first: the facts are scanned once to detect skewed users and once per join branch.
    return join_per_user(
        union_by_name(direct_facts, materialize_as_table(linked_facts)),
        programme.users.select("user_id"),
        build_timeline,
    )


def send_day_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute features and the outcome for each day on which a user who had not yet activated was emailed.

    A user can have hundreds of such anchor dates. To avoid joining each one to every earlier fact, each fact
    emits a delta on the day it enters the feature window and another on the day it expires. A single running
    total per user then gives the values at all anchor dates.
    """
    programme = Programme(spark, source, settings)
    contact_send_days = (
        filter_date_range(programme.sends, "event_on")
        .selectExpr("contact_key", "event_on AS day")
        .distinct()
    )
    send_days = resolve_totals(
        contact_send_days, programme.contact_links, "contact_key"
    )
    facts = union_by_name(
        programme.purchases.selectExpr(
            "user_id", "'purchase' AS kind", "tx_date AS day", "tx_id", "amount"
        ),
        programme.ledger.selectExpr(
            "user_id", "'points' AS kind", "entry_date AS day", "amount"
        ),
        materialize_as_table(send_days.selectExpr("user_id", "'email' AS kind", "day")),
    )
    users = programme.users.select("user_id").join(
        programme.activations(), "user_id", "left"
    )
    aggregate_unskewed_users = partial(_totals_on_send_days, condense=False)
    return join_per_user(
        facts, users, aggregate_unskewed_users, _totals_on_send_days
    ).select(
        "user_id",
        "t0",
        *(zero_if_null(name).alias(name) for name in ("tx_1m", "tx_3m")),
        *(
            zero_if_null(name).cast(MONEY_TYPE).alias(name)
            for name in ("spend_3m", "points")
        ),
        F.datediff("t0", "bought_on").alias("days_since_purchase"),
        follows_within_days("activated_on", "t0", settings.outcome.days).alias(
            "outcome"
        ),
    )


def _totals_on_send_days(facts: DataFrame, condense: bool = True) -> DataFrame:
    """Compute running totals on send days. ``condense`` pre-aggregates by day without affecting the result."""
    user_columns = ["user_id", "activated_on"]
    next_tx_date = F.lead("day").over(
        Window.partitionBy("user_id", "tx_id").orderBy("day")
    )
    facts = facts.filter("activated_on IS NULL OR day < activated_on")
    if condense:
        facts = facts.groupBy(*user_columns, "kind", "tx_id", "day").agg(
            *sum_columns("amount")
        )
    deltas = facts.withColumn("handover", next_tx_date + 1).select(
        *user_columns, F.inline(_fact_deltas())
    )
    if condense:
        deltas = deltas.groupBy(*user_columns, "t0").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _RUNNING_AGGREGATES.items())
        )
    cumulative_window = Window.partitionBy("user_id").orderBy("t0")
    running_totals = deltas.withColumns(
        {
            name: agg_fn(name).over(cumulative_window)
            for name, agg_fn in _RUNNING_AGGREGATES.items()
        }
    )
    # The range frame includes all deltas for the same day, so that day's rows are identical and can be deduplicated.
    return running_totals.filter("emailed_on = t0").distinct()


def _fact_deltas() -> Column:
    """Build an array of a fact's deltas to the running metrics, each effective from its anchor date ``t0``.

    If a transaction id appears on several days, each occurrence supersedes the previous one to avoid double counting.
    """
    kind = F.col("kind")
    day = F.col("day")
    amount = F.col("amount")
    tx_increment = F.expr("int(tx_id IS NOT NULL)")

    def build_delta(t0: Column, **values: Column) -> Column:
        return F.struct(
            t0.alias("t0"),
            *(
                values.get(name, F.lit(None)).alias(name)
                for name in _RUNNING_AGGREGATES
            ),
        )

    purchase_deltas = F.array(
        build_delta(
            day + 1,
            tx_1m=tx_increment,
            tx_3m=tx_increment,
            spend_3m=amount,
            bought_on=day,
        ),
        build_delta(
            F.least(trailing_window_exit(day, 1), "handover"), tx_1m=-tx_increment
        ),
        build_delta(
            F.least(trailing_window_exit(day, 3), "handover"), tx_3m=-tx_increment
        ),
        build_delta(trailing_window_exit(day, 3), spend_3m=-amount),
    )
    return (
        F.when(kind == "purchase", purchase_deltas)
        .when(kind == "points", F.array(build_delta(day + 1, points=amount)))
        .otherwise(F.array(build_delta(day, emailed_on=day)))
    )
