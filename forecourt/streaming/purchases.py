"""Streaming purchase features and eligibility for the next scoring date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import MONEY_TYPE, flag, sum_columns
from forecourt.functions.dates import in_trailing_window
from forecourt.operators.facts import filter_date_range, union_by_name
from forecourt.operators.purchases import derived_features, row_measures
from forecourt.programme import Programme
from forecourt.runtime import materialize, materialize_as_table
from forecourt.sources import Source
from forecourt.streaming.runner import (
    MicroBatch,
    Pace,
    job_folder,
    run_streaming_upsert,
)

# Encodes the payment method as a non-null sort key that orders nulls last.
_SORTABLE_METHOD = "coalesce('0' || payment_method, '1')"

# Sentinel for totals not tied to a payment method. Sorts after all encoded methods.
_NO_METHOD = "2"

_SEEN_KEY = ["user_id", "is_transaction", "item"]


def stream_purchase_features(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each buyer's purchase features for the scoring date from the purchase stream.

    Distinct counts and purchase gaps are not additive, so the ``<output>/seen`` state table stores one row per
    transaction, flagging the counts it contributes to, and one per raw ``user_key`` variant, with its purchase
    dates. Each batch's state deltas are added to ``<output>/totals``. Transactions are never collected per user,
    so hot keys such as house cards are no more expensive to update than others.
    """
    # A trailing window longer than the lookback would only duplicate the overall count.
    trailing_months = [
        months
        for months in settings.rules.trailing_months
        if months <= settings.scoring.lookback_months
    ]
    settings = settings.changed(rules={"trailing_months": trailing_months})
    feature_cols = [
        *settings.count_features,
        "spend",
        "mean_gap_days",
        "weekend_share",
        "peak_share",
        "cross_sell",
    ]

    def update_features(batch: MicroBatch) -> DataFrame:
        features_df = _update_user_totals(batch, settings).withColumns(
            derived_features(settings.codes)
        )
        return features_df.select("user_id", "payment_group", *feature_cols).fillna(
            {"spend": 0}
        )

    purchases_df = _read_purchase_stream(
        Programme(spark, source, settings), pace
    ).withColumn("method", F.expr(_SORTABLE_METHOD))
    input_df = purchases_df.select(
        "user_id",
        "user_key",
        "tx_id",
        "tx_date",
        "tx_at",
        "category",
        "method",
        "amount",
    )
    folder = job_folder(
        spark,
        output,
        "live_purchase_totals",
        settings.describe("codes", "rules", "scoring"),
    )
    return run_streaming_upsert(input_df, folder, ["user_id"], pace, update_features)


def stream_scoring_eligibility(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit each user in the scoring cohort once they reach the minimum number of distinct transactions.

    ``<output>/earliest`` stores only each user's first ``min_transactions`` transactions. Any other transaction
    matters only if a late-arriving row gives it an earlier date, in which case that row adds it back to the state.
    """
    programme = Programme(spark, source, settings)
    cohort_df = materialize_as_table(
        programme.scoring_cohort().members.select("user_id")
    )
    min_transactions = settings.rules.min_transactions

    def get_first_transactions(transactions_df: DataFrame) -> DataFrame:
        # Spark also applies the rank filter before the shuffle, so each task shuffles few rows for a hot key.
        row_number = F.row_number().over(
            Window.partitionBy("user_id").orderBy("tx_date", "tx_id")
        )
        deduplicated_df = transactions_df.groupBy("user_id", "tx_id").agg(
            F.min("tx_date").alias("tx_date")
        )
        return deduplicated_df.withColumn("position", row_number).filter(
            F.col("position") <= min_transactions
        )

    def update_eligibility(batch: MicroBatch) -> DataFrame:
        state_df = materialize(
            get_first_transactions(batch.rows).join(
                batch.partners_in(cohort_df, "user_id"), "user_id"
            )
        )
        if (
            previous_df := batch.earlier_rows(state_df.select("user_id"), "earliest")
        ) is not None:
            state_df = materialize(
                get_first_transactions(state_df.unionByName(previous_df))
            )
        batch.upsert("earliest", state_df, ["user_id", "position"])
        return (
            state_df.groupBy("user_id")
            .agg(
                F.min("tx_date").alias("first_purchase_on"),
                F.max(
                    F.when(F.col("position") == min_transactions, F.col("tx_date"))
                ).alias("eligible_on"),
            )
            .filter("eligible_on IS NOT NULL")
        )

    purchases_df = (
        _read_purchase_stream(programme, pace)
        .filter("tx_id IS NOT NULL")
        .select("user_id", "tx_id", "tx_date")
    )
    folder = job_folder(
        spark,
        output,
        "live_eligibility",
        settings.describe("codes", "rules", "scoring"),
    )
    return run_streaming_upsert(
        purchases_df, folder, ["user_id"], pace, update_eligibility
    )


def _read_purchase_stream(programme: Programme, pace: Pace) -> DataFrame:
    period = programme.settings.scoring
    streams = programme.streaming("purchases", files_per_batch=pace.files_per_batch)
    return filter_date_range(
        streams.purchases, "tx_date", period.window_start, period.as_of
    )


def _update_user_totals(batch: MicroBatch, settings: Settings) -> DataFrame:
    """Update the running totals per user and payment method, and return user-level totals for the batch's users."""
    measures = row_measures(settings.rules)
    measures_df = batch.rows.withColumn(
        "amount", F.col("amount").cast(MONEY_TYPE)
    ).withColumns(measures)
    deltas_df = union_by_name(
        measures_df.select("user_id", "method", *measures),
        _update_seen_state(batch, settings),
    )
    key_cols = ["user_id", "method"]
    measure_cols = [*measures, *settings.count_features, "gap_count", "gap_days"]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(*key_cols).agg(*sum_columns(*measure_cols, "method_tx_count"))
        )

    totals_df = sum_by_key(deltas_df)
    if (
        previous_df := batch.earlier_rows(totals_df.select("user_id"), "totals")
    ) is not None:
        totals_df = sum_by_key(totals_df.unionByName(previous_df))
    batch.upsert("totals", totals_df, key_cols)

    # If a user has no transaction IDs, all of their payment methods tie on count.
    top_method = F.expr("min(struct(-coalesce(method_tx_count, 0), method)).method")
    payment_method = F.when(top_method != "1", F.substr(top_method, F.lit(2)))
    return totals_df.groupBy("user_id").agg(
        *sum_columns(*measure_cols), payment_method.alias("payment_method")
    )


def _update_seen_state(batch: MicroBatch, settings: Settings) -> DataFrame:
    """Update the ``seen`` state table and return the deltas to each user's counts and purchase gaps."""
    incoming_df = materialize(_build_seen_rows(batch.rows, settings))
    previous_df = batch.earlier_rows(incoming_df.select(*_SEEN_KEY), "seen")
    if previous_df is None:
        batch.upsert("seen", incoming_df, _SEEN_KEY)
        return _seen_row_deltas(incoming_df.withColumn("sign", F.lit(1)), settings)
    array_aggs = [
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("methods", "days")
    ]
    flag_aggs = [F.max(name).alias(name) for name in settings.count_features]
    merged_df = materialize(
        incoming_df.unionByName(previous_df)
        .groupBy(*_SEEN_KEY)
        .agg(*flag_aggs, *array_aggs)
    )
    batch.upsert("seen", merged_df, _SEEN_KEY)
    return _seen_row_deltas(
        union_by_name(
            merged_df.withColumn("sign", F.lit(1)),
            previous_df.withColumn("sign", F.lit(-1)),
        ),
        settings,
    )


def _build_seen_rows(purchases_df: DataFrame, settings: Settings) -> DataFrame:
    """Build rows for the ``seen`` state table. The lookback window bounds the number of dates per ``user_key``."""
    as_of = F.lit(settings.scoring.as_of)
    category = F.col("category")
    count_conditions = {
        "tx_count": F.lit(True),
        "tx_fuel": category == "fuel",
        "tx_store": category == "store",
    }
    for months in settings.rules.trailing_months:
        count_conditions[f"tx_{months}m"] = in_trailing_window(
            F.col("tx_date"), as_of, months
        )
    is_transaction = F.col("is_transaction")
    return (
        purchases_df.withColumn("is_transaction", F.explode(F.lit([True, False])))
        .withColumn("item", F.expr("if(is_transaction, tx_id, user_key)"))
        .filter("item IS NOT NULL")
        .groupBy(*_SEEN_KEY)
        .agg(
            *(
                F.max(flag(is_transaction & condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.collect_set(F.when(is_transaction, F.col("method"))).alias("methods"),
            F.collect_set(F.when(~is_transaction, F.col("tx_date"))).alias("days"),
        )
    )


def _seen_row_deltas(seen_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each ``seen`` row's contribution to its user's totals, multiplied by its ``sign``."""
    # The purchase gaps for a user_key sum to its last date minus its first, regardless of arrival order.
    overall_df = seen_df.selectExpr(
        "user_id",
        f"'{_NO_METHOD}' AS method",
        *(f"sign * {name} AS {name}" for name in settings.count_features),
        "sign * greatest(size(days) - 1, 0) AS gap_count",
        "sign * datediff(array_max(days), array_min(days)) AS gap_days",
    )
    return union_by_name(
        overall_df,
        seen_df.selectExpr(
            "user_id", "explode(methods) AS method", "sign AS method_tx_count"
        ),
    )
