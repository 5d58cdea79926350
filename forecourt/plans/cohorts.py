"""Jobs that compute cohort membership, anchor dates and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.operators import features
from forecourt.operators.cohorts import with_days_to_anchor
from forecourt.operators.purchases import count_transactions
from forecourt.programme import Programme
from forecourt.sources import Source


def first_activation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date of each user's first app transaction."""
    return Programme(spark, source, settings).activations()


def training_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return training users with their label and anchor date (the activation date, or else the cutoff)."""
    members_df = Programme(spark, source, settings).training_cohort().members
    return members_df.select("user_id", "registered_on", "activated_on", "t0", "label")


def scoring_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recently registered users with no app transaction on or before the as-of date."""
    return (
        Programme(spark, source, settings)
        .scoring_cohort()
        .members.select("user_id", "registered_on", "t0")
    )


def activation_label(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return labels for both cohorts: 1 if the user activated before the cutoff, and always 0 in scoring."""
    return _union_cohorts(Programme(spark, source, settings)).select(
        "cohort", "user_id", "label"
    )


def activation_latency(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the signed number of days from registration to the anchor date for every user in either cohort."""
    members_df = with_days_to_anchor(_union_cohorts(Programme(spark, source, settings)))
    return members_df.select(
        "cohort", "user_id", "label", "registered_on", "t0", "days_to_t0"
    )


def eligible_users(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return training users with enough distinct transactions before their anchor date, without building features."""
    programme = Programme(spark, source, settings)
    tx_counts_df = count_transactions(programme.purchases, programme.training_cohort())
    return features.eligible_users(tx_counts_df, settings.rules)


def _union_cohorts(programme: Programme) -> DataFrame:
    training_df = programme.training_cohort().members.withColumn(
        "cohort", F.lit("training")
    )
    return training_df.unionByName(
        programme.scoring_cohort().members.withColumn("cohort", F.lit("scoring"))
    )
