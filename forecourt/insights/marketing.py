"""Email and in-app offer performance: open rates, last-touch attribution and campaign lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.dates import to_calendar_date
from forecourt.operators.facts import union_by_name
from forecourt.operators.identity import resolve_totals
from forecourt.operators.sequences import sends_with_first_open
from forecourt.programme import Programme
from forecourt.runtime import materialize
from forecourt.sources import Source

# In ascending attribution priority, used to break ties between touches on the same day.
TOUCH_KINDS = ("email_sent", "email_open", "app_view")

# Treatment and control arm values in the campaigns table.
ARMS = ("mailed", "holdout")


def email_open_matching(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    within_hours: int = 168,
) -> DataFrame:
    """Compute the unique open rate and mean time to first open per send date.

    The logs have no message id, so an open is matched to the same contact's latest send at or before it, if
    that is at most ``within_hours`` earlier. Sends are deduplicated by contact and timestamp.
    """
    sends = sends_with_first_open(
        Programme(spark, source, settings).emails, within_hours
    )
    return sends.groupBy(to_calendar_date("sent_at").alias("send_date")).agg(
        F.count("*").alias("sends"),
        F.count("hours_to_open").alias("opened_sends"),
        (F.count("hours_to_open") / F.count("*")).alias("open_rate"),
        F.avg("hours_to_open").alias("mean_hours_to_open"),
    )


def last_touch_before_activation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    within_days: int = 30,
) -> DataFrame:
    """Attribute each activation to the last email or offer view in the ``within_days`` before the activation date."""
    programme = Programme(spark, source, settings)
    activations = materialize(programme.activations())
    sent, opened, viewed = range(len(TOUCH_KINDS))
    emails = programme.emails.groupBy(
        "contact_key", F.col("event_on").alias("day")
    ).agg(F.max(F.when(F.col("kind") == "open", opened).otherwise(sent)).alias("kind"))
    views = programme.views.selectExpr(
        "device_id", "event_date AS day", f"{viewed} AS kind"
    ).distinct()
    touches = (
        union_by_name(
            resolve_totals(emails, programme.contact_links, "contact_key", activations),
            resolve_totals(views, programme.device_links, "device_id", activations),
        )
        .filter(F.datediff("activated_on", "day").between(1, within_days))
        .groupBy("user_id")
        .agg(
            F.max(F.struct("day", "kind")).alias("last"),
            F.count_distinct("day").alias("touch_days"),
        )
    )
    return activations.join(touches, "user_id", "left").select(
        "user_id",
        "activated_on",
        F.coalesce(F.get(F.lit(list(TOUCH_KINDS)), "last.kind"), F.lit("none")).alias(
            "last_touch"
        ),
        F.datediff("activated_on", "last.day").alias("days_before"),
        F.coalesce("touch_days", F.lit(0)).alias("touch_days"),
    )


def campaign_holdout_lift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    response_days: int = 14,
) -> DataFrame:
    """Estimate each campaign's incremental activations by comparing mailed users with its randomised holdout.

    A response is an activation within ``response_days``, including the send day. Users who appear in both arms or
    had already activated are excluded, and duplicate rows count once. ``lift`` is the difference between the arms'
    response rates and ``lift_se`` is its standard error; both are null if an arm is empty.
    """
    programme = Programme(spark, source, settings)
    days_to_activation = F.datediff("activated_on", "campaign_date")
    is_eligible = F.expr("arm = other_arm") & (
        days_to_activation.isNull() | (days_to_activation >= 0)
    )

    def count_arm(arm: str) -> list[Column]:
        in_arm = is_eligible & (F.col("arm") == arm)
        has_responded = in_arm & (days_to_activation < response_days)
        return [
            F.count_if(in_arm).alias(f"{arm}_users"),
            F.count_if(has_responded).alias(f"{arm}_responses"),
        ]

    p_mailed, p_holdout = (
        F.try_divide(f"{arm}_responses", f"{arm}_users") for arm in ARMS
    )
    variances = [
        F.try_divide(rate * (1 - rate), f"{arm}_users")
        for arm, rate in zip(ARMS, (p_mailed, p_holdout))
    ]
    return (
        programme.sources["campaigns"]
        .filter(F.col("arm").isin(*ARMS))
        .dropna()
        .groupBy("user_id", "campaign_date")
        .agg(F.min("arm").alias("arm"), F.max("arm").alias("other_arm"))
        .join(programme.activations(), "user_id", "left")
        .groupBy("campaign_date")
        .agg(
            *(count for arm in ARMS for count in count_arm(arm)),
            F.count_if(~is_eligible).alias("excluded_users"),
        )
        .withColumns(
            {
                "lift": p_mailed - p_holdout,
                "lift_se": F.sqrt(sum(variances)),
                "extra_activations": (p_mailed - p_holdout) * F.col("mailed_users"),
            }
        )
    )
