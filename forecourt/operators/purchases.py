"""Purchase features, all computed in one pass over a cohort's history.

Every feature is derived from sums. Distinct counts sum a 0/1 flag set on one row per transaction, and the
mean gap uses a flag set on one row per purchase day. Using several ``count(DISTINCT ...)`` expressions in
one aggregation would instead make Spark duplicate every row once per count.

Counts ignore duplicate and null transaction ids. Sums, tickets and shares use all rows without deduplication.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.config import SourceCodes, FeatureRules, Settings
from forecourt.functions.arithmetic import MONEY_TYPE, flag, rounded_ratio, sum_columns
from forecourt.functions.codes import payment_group_of
from forecourt.functions.dates import hour_of_day, in_trailing_window, iso_weekday
from forecourt.operators.cohorts import ANCHOR, Cohort
from forecourt.operators.history import summarise_history
from forecourt.operators.skew import transform_by_key, repeat_rows


def purchase_features(
    purchases: DataFrame, cohort: Cohort, settings: Settings
) -> DataFrame:
    """Compute one row of purchase features per ``(user_id, t0)`` that has any history.

    If the caller selects a subset of the columns, Spark prunes the computation of the rest.
    """
    summary_fn = partial(summarise_purchases, settings=settings)
    return summarise_history(
        purchases, cohort, partial(summary_fn, condense=False), summary_fn
    )


def summarise_purchases(
    history: DataFrame, settings: Settings, condense: bool = True
) -> DataFrame:
    """Aggregate history rows into purchase features.

    With ``condense``, rows are pre-aggregated before each window, so window partition size is bounded by the
    number of dates and payment methods, however many rows a user or transaction has. This does not change
    the result and is unnecessary overhead for users known to have few rows.
    """
    day_keys = [*ANCHOR, "user_key", "tx_date", "payment_method"]
    line_keys = [*day_keys, "tx_id", "category"]

    def sum_measures(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *sum_columns(*(name for name in df.columns if name not in line_keys))
        )

    lines = history.select(
        *line_keys,
        *(expr.alias(name) for name, expr in row_measures(settings.rules).items()),
    )
    lines = _flag_transactions(
        sum_measures(lines, line_keys) if condense else lines, settings.rules
    )
    gaps_df = _flag_purchase_gaps(sum_measures(lines, day_keys) if condense else lines)
    method_totals = sum_measures(gaps_df, [*ANCHOR, "payment_method"])

    # Pick the most used raw payment method before mapping it to a group. Break ties in ascending order, nulls last.
    top_payment_method = F.expr(
        "min(struct(-method_tx_count, payment_method IS NULL, payment_method)).payment_method"
    )
    totals = method_totals.groupBy(*ANCHOR).agg(
        top_payment_method.alias("payment_method"),
        F.max("method_tx_count").alias("method_tx_count"),
        *sum_columns(
            *(
                name
                for name in method_totals.columns
                if name not in (*line_keys, "method_tx_count")
            )
        ),
    )
    return totals.withColumns(derived_features(settings.codes))


def row_measures(rules: FeatureRules) -> dict[str, Column]:
    """Return the per-row expressions that sum to a user's purchase totals."""
    return {
        "spend": F.col("amount"),
        "spend_fuel": F.expr("if(category = 'fuel', amount, NULL)"),
        "spend_store": F.expr("if(category = 'store', amount, NULL)"),
        "fuel_rows": F.expr("int(category = 'fuel')"),
        "store_rows": F.expr("int(category = 'store')"),
        "priced_fuel_rows": F.expr("int(category = 'fuel' AND amount IS NOT NULL)"),
        "priced_store_rows": F.expr("int(category = 'store' AND amount IS NOT NULL)"),
        "identified_rows": F.expr("int(tx_id IS NOT NULL)"),
        "weekend_rows": flag(iso_weekday("tx_date").isin(*rules.weekend_days)),
        "peak_rows": flag(hour_of_day("tx_at").isin(*rules.peak_hours)),
    }


def derived_features(codes: SourceCodes) -> dict[str, Column]:
    """Return the expressions for features derived from a user's totals.

    Shares can exceed 1 because rows with a null transaction id count in the numerator but not the denominator.
    """
    category_count = F.expr("bigint(fuel_rows > 0) + bigint(store_rows > 0)")
    return {
        "payment_group": payment_group_of(F.col("payment_method"), codes),
        **{
            name: F.col(name).cast(MONEY_TYPE)
            for name in ("spend", "spend_fuel", "spend_store")
        },
        "ticket_fuel": rounded_ratio(F.col("spend_fuel"), F.col("priced_fuel_rows"), 0),
        "ticket_store": rounded_ratio(
            F.col("spend_store"), F.col("priced_store_rows"), 0
        ),
        "weekend_share": rounded_ratio(
            F.col("weekend_rows"), F.col("identified_rows"), 3
        ),
        "peak_share": rounded_ratio(F.col("peak_rows"), F.col("identified_rows"), 3),
        "mean_gap_days": rounded_ratio(F.col("gap_days"), F.col("gap_count"), 2),
        "category_count": category_count,
        "cross_sell": flag(category_count == 2),
    }


def count_transactions(purchases: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute only ``(user_id, t0, tx_count)``, which is enough to determine eligibility."""

    def count_distinct_transactions(history: DataFrame) -> DataFrame:
        return history.groupBy(*ANCHOR).agg(F.count_distinct("tx_id").alias("tx_count"))

    return summarise_history(purchases, cohort, count_distinct_transactions)


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return ``(user_id, user_key, tx_date, gap_days)`` per purchase, with the days since the key's previous one.

    ``gap_days`` is null for a key's first purchase and 0 for additional purchases on the same day.
    """

    def add_gaps(df: DataFrame) -> DataFrame:
        return df.withColumn("gap_days", _days_since_previous("user_key"))

    def add_gaps_for_heavy_keys(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("further"))
        same_day_repeats = repeat_rows(daily_df, "further").withColumn(
            "gap_days", F.lit(0)
        )
        return add_gaps(daily_df.drop("further")).unionByName(same_day_repeats)

    return transform_by_key(
        purchases.select("user_id", "user_key", "tx_date"),
        "user_key",
        add_gaps,
        add_gaps_for_heavy_keys,
    )


def _days_since_previous(*partition_cols: str) -> Column:
    return F.datediff(
        "tx_date",
        F.lag("tx_date").over(Window.partitionBy(*partition_cols).orderBy("tx_date")),
    )


def _flag_transactions(lines: DataFrame, rules: FeatureRules) -> DataFrame:
    """Flag one line per transaction for each distinct count it contributes to. All flags share a single sort."""
    ordered_window = Window.partitionBy(*ANCHOR, "tx_id").orderBy("payment_method")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    helper_cols = {
        "position": F.row_number().over(ordered_window),
        "method_start": F.rank().over(ordered_window),
        "any_fuel": F.max("fuel_rows").over(unbounded_window),
        "any_store": F.max("store_rows").over(unbounded_window),
        "last_date": F.max("tx_date").over(unbounded_window),
    }
    is_first_line = F.expr("tx_id IS NOT NULL AND position = 1")
    flag_cols = {
        "method_tx_count": flag(
            F.expr("tx_id IS NOT NULL AND position = method_start")
        ),
        "tx_count": flag(is_first_line),
        "tx_fuel": flag(is_first_line & F.expr("any_fuel > 0")),
        "tx_store": flag(is_first_line & F.expr("any_store > 0")),
    }
    for months in rules.trailing_months:
        flag_cols[f"tx_{months}m"] = flag(
            is_first_line & in_trailing_window(F.col("last_date"), F.col("t0"), months)
        )
    return lines.withColumns(helper_cols).withColumns(flag_cols).drop(*helper_cols)


def _flag_purchase_gaps(df: DataFrame) -> DataFrame:
    """Compute and flag the gaps between purchase days, separately for each ``user_key`` variant of a user."""
    gaps_df = df.withColumn("gap_days", _days_since_previous(*ANCHOR, "user_key"))
    return gaps_df.withColumn("gap_count", flag(F.col("gap_days") > 0))
