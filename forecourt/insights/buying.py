"""Purchase behaviour and activation: pre/post spend, and breakdowns by site, payment group and hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import flag, sum_money, sum_columns
from forecourt.functions.codes import payment_group_of
from forecourt.functions.dates import hour_of_day, iso_weekday, month_start
from forecourt.operators.cohorts import ANCHOR
from forecourt.operators.facts import filter_date_range
from forecourt.operators.features import eligible_users
from forecourt.operators.history import join_per_user, summarise_history
from forecourt.operators.shuffles import repartition_by_key, estimate_task_count
from forecourt.operators.skew import salted_join
from forecourt.programme import Programme
from forecourt.runtime import materialize
from forecourt.sources import Source


def spend_around_activation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    days: int = 90,
) -> DataFrame:
    """Aggregate each activated training user's transactions and spend in the ``days`` before and after activation.

    The activation day is excluded from both windows. The difference is the apparent value of an activation.
    """
    programme = Programme(spark, source, settings)
    activated = materialize(
        programme.training_cohort().members.filter("label = 1").select(*ANCHOR)
    )
    purchases = filter_date_range(
        programme.purchases,
        "tx_date",
        end=settings.training.cutoff + timedelta(days=days),
    )
    is_before = F.expr("tx_date < t0")
    is_after = F.expr("tx_date > t0")
    tx_filters = {
        "tx_before": is_before,
        "tx_after": is_after,
        "app_tx_after": is_after & (F.col("channel") == settings.codes.app_channel),
    }

    def aggregate_pre_post(df: DataFrame) -> DataFrame:
        transactions = (
            df.filter(F.abs(F.datediff("tx_date", "t0")) <= days)
            .groupBy(*ANCHOR, "tx_id")
            .agg(
                *(
                    F.max(flag(cond & F.col("tx_id").isNotNull())).alias(name)
                    for name, cond in tx_filters.items()
                ),
                F.sum(F.when(is_before, F.col("amount"))).alias("spend_before"),
                F.sum(F.when(is_after, F.col("amount"))).alias("spend_after"),
            )
        )
        spend_aggs = (
            sum_money(name).alias(name) for name in ("spend_before", "spend_after")
        )
        return transactions.groupBy(*ANCHOR).agg(*sum_columns(*tx_filters), *spend_aggs)

    return activated.join(
        join_per_user(purchases, activated, aggregate_pre_post), ANCHOR, "left"
    ).fillna(0)


def site_activation_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute activation rate and lift per site, assigning each training set user to their home site.

    The home site is the one with the most distinct transactions by the user before the anchor date; ties are
    broken by the smallest site code.
    """
    programme = Programme(spark, source, settings)

    def assign_home_sites(history: DataFrame) -> DataFrame:
        visits = (
            history.filter("tx_id IS NOT NULL")
            .select("user_id", "label", "tx_id", "site")
            .distinct()
        )
        is_first_tx_row = (
            F.row_number().over(Window.partitionBy("user_id", "tx_id").orderBy("site"))
            == 1
        )
        site_visits = (
            visits.withColumn("tx_count", flag(is_first_tx_row))
            .groupBy("user_id", "label", "site")
            .agg(F.count("*").alias("visits"), *sum_columns("tx_count"))
        )
        home_site = F.expr("min(if(site IS NULL, NULL, struct(-visits, site))).site")
        return site_visits.groupBy("user_id", "label").agg(
            home_site.alias("site"), *sum_columns("tx_count")
        )

    users = summarise_history(
        programme.purchases, programme.training_cohort(), assign_home_sites
    )
    site_counts = materialize(
        eligible_users(users, settings.rules)
        .filter("site IS NOT NULL")
        .groupBy("site")
        .agg(F.count("*").alias("user_count"), F.sum("label").alias("positives"))
    )
    rate = F.col("positives") / F.col("user_count")
    overall_rate = site_counts.selectExpr("sum(positives) / sum(user_count)").scalar()
    return site_counts.withColumns(
        {"activation_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def payment_mix_by_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly payment group mix, split by whether the buyer had activated by the purchase date."""
    programme = Programme(spark, source, settings)
    group = F.coalesce(
        payment_group_of(F.col("payment_method"), settings.codes), F.lit("UNKNOWN")
    )
    purchases = programme.purchases.select(
        "user_id", "tx_id", "tx_date", "amount", group.alias("payment_group")
    )
    num_tasks = estimate_task_count(purchases)
    group_cols = ["tx_month", "activated", "payment_group"]
    # Expand each purchase into a transaction row and a buyer row; the buyer row has a null tx_id and holds the amount.
    expanded = (
        salted_join(
            purchases,
            programme.activations(),
            ["user_id"],
            "left",
            tasks=num_tasks,
            slice_column="slice",
        )
        .select(
            "user_id",
            "slice",
            month_start("tx_date").alias("tx_month"),
            flag(F.col("activated_on") <= F.col("tx_date")).alias("activated"),
            "payment_group",
            F.inline(
                F.expr(
                    "array(struct(tx_id, NULL AS amount), struct(NULL AS tx_id, amount))"
                )
            ),
        )
        .groupBy("user_id", "slice", *group_cols, "tx_id")
        .agg(*sum_columns("amount"))
        .select(
            *group_cols,
            "tx_id",
            F.when(F.col("tx_id").isNull(), F.col("user_id")).alias("buyer"),
            "amount",
        )
    )
    dedup_keys = [*group_cols, "tx_id", "buyer"]
    payment_mix = (
        repartition_by_key(expanded, num_tasks, *dedup_keys)
        .groupBy(*dedup_keys)
        .agg(*sum_columns("amount"))
        .groupBy(*group_cols)
        .agg(
            F.count("tx_id").alias("tx_count"),
            F.count("buyer").alias("user_count"),
            sum_money("amount").alias("spend"),
        )
    )
    total_tx_count = F.sum("tx_count").over(Window.partitionBy("tx_month", "activated"))
    return payment_mix.withColumn("tx_share", F.try_divide("tx_count", total_tx_count))


def purchase_hour_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training users' purchases before their anchor date by label, category, weekday (Monday = 1) and hour.

    Use it to validate the configured weekend days and peak hours. A missing time counts as hour 0.
    """
    programme = Programme(spark, source, settings)
    group_cols = ["label", "category", "iso_weekday", "hour_of_day"]

    def count_per_user(history: DataFrame) -> DataFrame:
        enriched = history.withColumns(
            {"iso_weekday": iso_weekday("tx_date"), "hour_of_day": hour_of_day("tx_at")}
        )
        return enriched.groupBy("user_id", *group_cols).count()

    profile = (
        summarise_history(
            programme.purchases, programme.training_cohort(), count_per_user
        )
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("user_count"))
    )
    total_row_count = F.sum("row_count").over(Window.partitionBy("label", "category"))
    return profile.withColumn("row_share", F.col("row_count") / total_row_count)
