"""Model dataset audits: user eligibility, point-in-time leakage and the impact of late-arriving data."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, ONE_DAY, Settings
from forecourt.functions.arithmetic import flag, zero_if_null
from forecourt.functions.dates import (
    to_calendar_date,
    follows_within_days,
    timestamp_ntz_literal,
)
from forecourt.operators.cohorts import ANCHOR, Cohort
from forecourt.operators.facts import union_by_name
from forecourt.operators.features import compare_datasets
from forecourt.operators.purchases import count_transactions
from forecourt.operators.skew import salted_join
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, literal_frame, materialize_as_table
from forecourt.sources import FACT_TABLES, SCHEMAS, Source


def eligibility_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all users per dataset by status: the first eligibility rule they fail, or ``eligible``.

    ``positives`` is the number of actual activations that each rule excludes.
    """
    programme = Programme(spark, source, settings)
    users = programme.users.select(
        "user_id", to_calendar_date("registered_at").alias("registered_on")
    )
    users = users.join(programme.activations(), "user_id", "left")
    registered_on = F.col("registered_on")
    activated_on = F.col("activated_on")
    tx_count = zero_if_null("tx_count")
    training = settings.training
    scoring = settings.scoring
    outcome = settings.outcome

    def build_funnel(
        dataset: str,
        cohort: Cohort,
        in_range: Column,
        excluded: Column,
        positive: Column,
    ) -> DataFrame:
        status = (
            F.when(registered_on.isNull(), "no_registration")
            .when(~in_range, "outside_range")
            .when(excluded, "already_activated")
            .when(tx_count >= settings.rules.min_transactions, "eligible")
            .when(tx_count == 0, "no_transaction")
            .when(tx_count == 1, "one_transaction")
            .otherwise("too_few_transactions")
        )
        return (
            users.join(
                count_transactions(programme.purchases, cohort), "user_id", "left"
            )
            .groupBy(F.lit(dataset).alias("dataset"), status.alias("status"))
            .agg(
                F.count("*").alias("user_count"),
                F.count_if(positive).alias("positives"),
            )
        )

    return union_by_name(
        build_funnel(
            "training",
            programme.training_cohort(),
            in_range=registered_on.between(
                training.registered_from, training.registered_to
            ),
            excluded=F.lit(False),
            positive=activated_on < training.cutoff,
        ),
        build_funnel(
            "scoring",
            programme.scoring_cohort(),
            in_range=registered_on.between(scoring.window_start, scoring.as_of),
            excluded=activated_on <= scoring.as_of,
            positive=activated_on.between(outcome.first_day, outcome.last_day),
        ),
    )


def anchor_leakage_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training users' fact rows before, on and after their anchor date, by source table and label.

    ``loaded_too_late`` counts facts that contribute to features but were loaded after the anchor date.
    They are visible in training but would not have been available for scoring on that date.
    """
    programme = Programme(spark, source, settings)
    programme.sources.check()
    members = (
        programme.training_cohort().materialized().members.select(*ANCHOR, "label")
    )

    def count_by_dates(key: str, *tables: tuple[str, DataFrame, str]) -> DataFrame:
        tagged_facts = (
            facts.selectExpr(
                f"'{name}' AS source_table",
                key,
                f"{date_col} AS day",
                "date(loaded_at) AS loaded_on",
            )
            for name, facts, date_col in tables
        )
        return materialize_as_table(
            union_by_name(*tagged_facts)
            .groupBy("source_table", key, "day", "loaded_on")
            .count()
        )

    def join_via_bridge(links: DataFrame, facts: DataFrame, key: str) -> DataFrame:
        # Only anchors matter here, so pre-aggregate each key's users per anchor to limit join fan-out.
        anchors = (
            salted_join(links, members, ["user_id"])
            .groupBy(key, "t0", "label")
            .agg(F.count("*").alias("links"))
        )
        return salted_join(facts, anchors, [key]).withColumn(
            "count", F.col("count") * F.col("links")
        )

    direct_counts = count_by_dates(
        "user_id",
        ("purchases", programme.keyed("purchases"), "tx_date"),
        ("points_ledger", programme.keyed("points_ledger"), "entry_date"),
    )
    email_counts = count_by_dates(
        "contact_key",
        ("email_sends", programme.sends, "event_on"),
        ("email_opens", programme.opens, "event_on"),
    )
    view_counts = count_by_dates(
        "device_id", ("app_events", programme.views, "event_date")
    )
    anchored_counts = union_by_name(
        salted_join(direct_counts, members, ["user_id"]),
        join_via_bridge(programme.contact_links, email_counts, "contact_key"),
        join_via_bridge(programme.device_links, view_counts, "device_id"),
        literal_frame(
            spark,
            [
                (name, label)
                for name in FACT_TABLES
                if name != "app_activity"
                for label in (0, 1)
            ],
            "source_table string, label int",
        ),
    )
    conditions = {
        "rows_before": "day < t0",
        "rows_on_t0": "day = t0",
        "rows_after": "day > t0",
        "rows_undated": "day IS NULL",
        "loaded_too_late": "day < t0 AND loaded_on > t0",
    }
    return anchored_counts.groupBy("source_table", "label").agg(
        *(
            zero_if_null(F.sum(F.when(F.expr(rule), F.col("count")))).alias(name)
            for name, rule in conditions.items()
        )
    )


def late_data_restatement(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    built_at: datetime | None = None,
) -> DataFrame:
    """Return users whose rows differ between the scoring set as of ``built_at`` and one built from all data.

    ``built_at`` defaults to noon on the day after the as-of date. Facts with a null ``loaded_at`` count as on time.
    """
    built_at = built_at or datetime.combine(settings.scoring.as_of + ONE_DAY, time(12))
    final = Programme(spark, source, settings)
    final.sources.check()
    is_on_time = F.col("loaded_at").isNull() | (
        F.col("loaded_at") < timestamp_ntz_literal(built_at)
    )
    tables = {name: final.sources[name] for name in SCHEMAS}
    early = final.over(
        tables | {name: tables[name].filter(is_on_time) for name in FACT_TABLES}
    )

    diff = compare_datasets(
        *run_in_parallel(spark, [early.scoring_set, final.scoring_set]),
        settings.features,
    )
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return diff.filter(F.size("changed") > 0).select(
        "user_id",
        status.alias("status"),
        F.when(status == "changed", F.array_join("changed", ",")).alias(
            "changed_features"
        ),
        F.col("old.tx_count").alias("early_tx_count"),
        F.col("new.tx_count").alias("final_tx_count"),
    )


def weekly_outcome_backtest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    weeks: int = 52,
) -> DataFrame:
    """Backtest weekly scoring dates up to the as-of date to find an upper bound on model performance.

    ``base_rate`` is the fraction of scored users who then activated, and ``coverage`` is the fraction of all
    activations that came from scored users. All weeks are computed in a single pass over the tables.
    """
    programme = Programme(spark, source, settings)
    horizon = settings.outcome.days
    scoring_dates = [
        settings.scoring.as_of - timedelta(weeks=offset) for offset in range(weeks)
    ]
    cohort = programme.scoring_cohort(scoring_dates).materialized()
    members = cohort.members.join(
        count_transactions(programme.purchases, cohort), ANCHOR, "left"
    ).select(
        *ANCHOR,
        flag(F.col("tx_count") >= settings.rules.min_transactions).alias("eligible"),
    )
    activations = (
        programme.activations(before=max(scoring_dates) + timedelta(days=horizon + 1))
        .filter(F.col("activated_on") > min(scoring_dates))
        .withColumn("t0", F.explode(F.lit(scoring_dates)))
        .filter(follows_within_days("activated_on", "t0", horizon) == 1)
    )
    date_spine = literal_frame(spark, [(day,) for day in scoring_dates], "t0 date")
    return (
        union_by_name(members.join(activations, ANCHOR, "full"), date_spine)
        .groupBy(F.col("t0").alias("as_of"))
        .agg(
            F.count("eligible").alias("cohort_users"),
            F.expr("count_if(eligible = 1)").alias("eligible_users"),
            F.count("activated_on").alias("all_activations"),
            F.expr("count_if(eligible = 1 AND activated_on IS NOT NULL)").alias(
                "eligible_activations"
            ),
        )
        .withColumns(
            {
                "base_rate": F.try_divide("eligible_activations", "eligible_users"),
                "coverage": F.try_divide("eligible_activations", "all_activations"),
            }
        )
    )
