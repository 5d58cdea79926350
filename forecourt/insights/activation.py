"""Activation analysis: time to activation, cohort retention and activation forecasts."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, ONE_DAY, Settings, shift_months
from forecourt.functions.dates import to_calendar_date, month_number, month_start
from forecourt.operators.cohorts import select_registrations
from forecourt.operators.facts import filter_date_range
from forecourt.programme import Programme
from forecourt.runtime import literal_frame
from forecourt.sources import Source

LIFECYCLE_STATES = ("idle", "occasional", "regular", "activated")


def activation_survival_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each quarterly registration cohort's activated share by days since registration (Kaplan-Meier).

    Users who have not activated by the as-of date are right-censored at that date.
    An activation before registration counts as day 0.
    """
    programme = Programme(spark, source, settings)
    as_of = settings.scoring.as_of
    observed_until = F.coalesce("activated_on", F.lit(as_of))
    durations = (
        select_registrations(programme.users, last=as_of)
        .join(programme.activations(before=as_of + ONE_DAY), "user_id", "left")
        .groupBy(
            F.trunc("registered_on", "quarter").alias("cohort_quarter"),
            F.greatest(F.datediff(observed_until, "registered_on"), F.lit(0)).alias(
                "duration_days"
            ),
        )
        .agg(F.count("*").alias("leaving"), F.count("activated_on").alias("activated"))
    )
    by_cohort = Window.partitionBy("cohort_quarter")
    survival_prob = F.product(1 - F.col("activated") / F.col("at_risk")).over(
        by_cohort.orderBy("duration_days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("leaving").over(by_cohort.orderBy(F.desc("duration_days")))
        )
        .filter("activated > 0")
        .select(
            "cohort_quarter",
            "duration_days",
            "at_risk",
            "activated",
            (1 - survival_prob).alias("activated_share"),
        )
    )


def app_retention_by_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each monthly activation cohort that transacts in the app in each later month."""
    activity = Programme(spark, source, settings).activity
    active_counts = (
        activity.select(
            "user_id", month_start(to_calendar_date("activity_at")).alias("month")
        )
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active in their first month, so the maximum count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("cohort_users", cohort_users).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )


def lifecycle_activation_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast monthly user counts per lifecycle state with a Markov chain fitted to historical transitions.

    In any month a registered user is ``activated``, or else ``idle``, ``occasional`` or ``regular`` for zero,
    one or multiple distinct transactions. Transitions are counted from the start of the training history through
    the as-of month. A state with no observed outgoing or self-transitions is treated as absorbing.
    """
    num_states = len(LIFECYCLE_STATES)
    transition_counts, user_counts = np.zeros((num_states, num_states)), np.zeros(
        num_states
    )
    for state, next_state, count in _count_monthly_transitions(
        Programme(spark, source, settings)
    ).collect():
        if next_state is None:
            user_counts[LIFECYCLE_STATES.index(state)] = count
        else:
            transition_counts[
                LIFECYCLE_STATES.index(state), LIFECYCLE_STATES.index(next_state)
            ] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast = []
    for month in range(months_ahead + 1):
        forecast += [
            (month, state, expected)
            for state, expected in zip(LIFECYCLE_STATES, user_counts.tolist())
        ]
        user_counts = user_counts @ transition_probs
    return literal_frame(
        spark, forecast, "months_ahead int, state string, expected_users double"
    )


def _count_monthly_transitions(programme: Programme) -> DataFrame:
    """Return at most twenty ``(state, next_state, count)`` rows. The next state is null for the last month."""
    first: date = programme.settings.training.history_from.replace(day=1)
    last: date = programme.settings.scoring.as_of.replace(day=1)
    end = shift_months(last, 1)
    purchase_states = (
        filter_date_range(programme.purchases, "tx_date", first, end)
        .filter("tx_id IS NOT NULL")
        .groupBy("user_id", month_start("tx_date").alias("month"))
        .agg(
            F.expr("if(min(tx_id) = max(tx_id), 'occasional', 'regular')").alias(
                "state"
            )
        )
        .groupBy("user_id")
        .agg(F.expr("map_from_entries(collect_list((month, state)))").alias("buying"))
    )

    def get_state(month: Column) -> Column:
        purchase_state = F.coalesce(F.try_element_at("buying", month), F.lit("idle"))
        return F.when(month_start("activated_on") <= month, "activated").otherwise(
            purchase_state
        )

    months = F.sequence(
        F.greatest(month_start("registered_on"), F.lit(first)),
        F.lit(last),
        F.expr("INTERVAL 1 MONTH"),
    )
    month = F.col("month")
    return (
        select_registrations(programme.users, last=end - ONE_DAY)
        .join(programme.activations(before=end), "user_id", "left")
        .join(purchase_states, "user_id", "left")
        .withColumn("month", F.explode(months))
        .groupBy(
            get_state(month), F.when(month < last, get_state(F.add_months(month, 1)))
        )
        .count()
    )
