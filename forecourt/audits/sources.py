"""Source table audits: data profiling, user attribution, join fan-out and duplicate transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import flag, sum_money, zero_if_null, sum_columns
from forecourt.functions.dates import to_calendar_date
from forecourt.operators.facts import union_by_name
from forecourt.operators.identity import with_user_id
from forecourt.operators.shuffles import estimate_task_count
from forecourt.operators.skew import (
    find_heavy_keys_in_sample,
    is_heavy,
    transform_by_key,
    salted_join,
    sample_fraction,
)
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize, has_small_input
from forecourt.sources import (
    DATE_COLUMNS,
    FACT_TABLES,
    SCHEMAS,
    Source,
    Sources,
    key_column,
)


def source_quality_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    late_after_days: int = 2,
) -> DataFrame:
    """Profile each of the nine source tables: row count, null keys, duplicates, date range and late-arriving rows.

    Rows that differ only in ``loaded_at`` are duplicates. A row is late if it was loaded more than
    ``late_after_days`` after its date. The job fails if a table does not match its declared schema.
    """
    sources = Sources(spark, source, settings.names)
    sources.check()
    profiles = run_in_parallel(
        spark,
        [
            partial(_profile_table, name, sources[name], late_after_days)
            for name in SCHEMAS
        ],
    )
    return union_by_name(*profiles).select(
        "source_table",
        "row_count",
        "null_keys",
        "distinct_keys",
        "repeated_rows",
        "undated_rows",
        "first_date",
        "last_date",
        "late_rows",
    )


def attribution_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many rows of each fact table resolve to a registered user, and at which step the rest fail.

    The status is ``no_key``, ``unresolved`` (the key maps to no user id), ``unknown_user``, ``one_user`` or
    ``several_users``. Every row is counted once, regardless of its date, type or scope.
    """
    programme = Programme(spark, source, settings)
    programme.sources.check()
    registered_users = programme.users.selectExpr("user_id", "1L AS known_users")

    def select_keys(*tables: str) -> DataFrame:
        return union_by_name(
            *(
                programme.sources[name].select(
                    F.lit(name).alias("source_table"), key_column(name)
                )
                for name in tables
            )
        )

    def resolve_via_bridge(facts: DataFrame, links: DataFrame, key: str) -> DataFrame:
        linked_users = salted_join(
            links, registered_users, ["user_id"], "left"
        ).distinct()
        users_per_key = linked_users.groupBy(key).agg(
            F.lit(True).alias("resolved"), *sum_columns("known_users")
        )
        counts = (
            facts.groupBy("source_table", key)
            .count()
            .withColumn("keyed", F.col(key).isNotNull())
        )
        return counts.join(users_per_key, key, "left")

    direct_counts = (
        with_user_id(
            select_keys("purchases", "app_activity", "points_ledger"), settings.codes
        )
        .groupBy(
            "source_table", "user_id", F.col("user_key").isNotNull().alias("keyed")
        )
        .agg(
            F.count("*").alias("count"), F.col("user_id").isNotNull().alias("resolved")
        )
        .join(registered_users, "user_id", "left")
    )
    email_keys = select_keys("email_sends", "email_opens").withColumn(
        "contact_key", F.lower("contact_key")
    )
    key_counts = union_by_name(
        direct_counts,
        resolve_via_bridge(email_keys, programme.contact_links, "contact_key"),
        resolve_via_bridge(
            select_keys("app_events"), programme.device_links, "device_id"
        ),
    )
    status = (
        F.when(F.col("known_users") > 1, "several_users")
        .when(F.col("known_users") == 1, "one_user")
        .when(F.col("resolved"), "unknown_user")
        .when(F.col("keyed"), "unresolved")
        .otherwise("no_key")
    )
    totals = key_counts.groupBy("source_table", status.alias("status")).agg(
        F.sum("count").alias("row_count")
    )
    table_row_count = F.sum("row_count").over(Window.partitionBy("source_table"))
    return totals.withColumn("row_share", F.col("row_count") / table_row_count)


def bridge_fanout_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report contact keys and devices with multiple bridge rows, and the extra event rows caused by join fan-out."""
    programme = Programme(spark, source, settings)

    def measure_fanout(
        bridge: str, links: DataFrame, events: DataFrame, key: str
    ) -> DataFrame:
        duplicate_keys = (
            links.groupBy(key)
            .agg(
                F.count("*").alias("link_rows"),
                F.count_distinct("user_id").alias("user_count"),
            )
            .filter("link_rows > 1")
        )
        return duplicate_keys.join(events.groupBy(key).count(), key, "left").select(
            F.lit(bridge).alias("bridge"),
            F.col(key).alias("link_key"),
            "link_rows",
            "user_count",
            zero_if_null("count").alias("event_rows"),
            (zero_if_null("count") * (F.col("link_rows") - 1)).alias("surplus_rows"),
        )

    return union_by_name(
        measure_fanout(
            "contacts", programme.contact_links, programme.emails, "contact_key"
        ),
        measure_fanout(
            "devices",
            programme.device_links,
            programme.sources["app_events"],
            "device_id",
        ),
    )


def repeated_transaction_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify transaction ids with multiple in-scope rows and report the spend added by exact duplicates.

    ``kind`` is the first match among ``copy`` (all rows identical), ``shared`` (multiple users), ``reversal``
    (both positive and negative amounts), ``split`` (multiple payment methods) and ``other``.
    """
    purchases = Programme(spark, source, settings).keyed("purchases")
    transactions = purchases.filter("tx_id IS NOT NULL").drop("loaded_at", "category")
    kind = (
        F.when(F.col("version_count") == 1, "copy")
        .when(F.col("user_count") > 1, "shared")
        .when(F.col("both_signs"), "reversal")
        .when(F.col("several_methods"), "split")
        .otherwise("other")
    )

    def summarize_transactions(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(
            F.count("*").alias("rows"), F.sum("amount").alias("total")
        )
        return versions.groupBy("tx_id").agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("version_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.expr("min(amount) < 0 AND max(amount) > 0").alias("both_signs"),
            F.expr("min(payment_method) != max(payment_method)").alias(
                "several_methods"
            ),
            sum_money(F.col("total") - F.col("amount")).alias("repeated_amount"),
        )

    duplicates = transform_by_key(transactions, "tx_id", summarize_transactions).filter(
        "row_count > 1"
    )
    return duplicates.select(
        "tx_id",
        "row_count",
        "version_count",
        "user_count",
        kind.alias("kind"),
        "repeated_amount",
    )


def _profile_table(name: str, table: DataFrame, late_after_days: int) -> DataFrame:
    """Profile a table, counting distinct keys and rows in one shuffle and sort by flagging first occurrences."""
    key = key_column(name)
    dtypes = dict(table.drop("loaded_at").dtypes)
    # Shuffle data compresses better with strings adjacent and the high-cardinality numbers and timestamps last.
    data_cols = sorted(
        dtypes, key=lambda column: {"date": 0, "string": 1}.get(dtypes[column], 2)
    )
    counters = [F.lit(1).alias("rows")]

    has_key = F.col(key).isNotNull()
    is_salted = F.col("slice").isNotNull()
    unsalted_keys = F.count_if(F.col("new_key") & has_key & ~is_salted)
    salted_keys = F.count_distinct(F.when(is_salted, F.col(key)))
    metrics = [
        F.lit(name).alias("source_table"),
        zero_if_null(F.sum("rows")).alias("row_count"),
        zero_if_null(F.sum(F.when(~has_key, F.col("rows")))).alias("null_keys"),
        (unsalted_keys + salted_keys).alias("distinct_keys"),
        (zero_if_null(F.sum("rows")) - F.count_if("new_version")).alias(
            "repeated_rows"
        ),
    ]
    if name in DATE_COLUMNS:
        event_date = to_calendar_date(DATE_COLUMNS[name])
        metrics += [
            zero_if_null(F.sum(F.when(event_date.isNull(), F.col("rows")))).alias(
                "undated_rows"
            ),
            F.min(event_date).alias("first_date"),
            F.max(event_date).alias("last_date"),
        ]
        if name in FACT_TABLES:
            counters.append(
                flag(
                    F.datediff(to_calendar_date("loaded_at"), event_date)
                    > late_after_days
                ).alias("late")
            )
            metrics.append(zero_if_null(F.sum("late")).alias("late_rows"))

    df = _repartition_by_salted_key(table.select(*counters, *data_cols), key, data_cols)
    # Keys often share a long prefix, so sort by their hash first. Equality still depends only on the actual values.
    window = Window.partitionBy(F.hash(key), key, "slice").orderBy(
        *(column for column in data_cols if column != key)
    )
    row_number = F.row_number().over(window)
    rank = F.rank().over(window)
    return df.withColumns(
        {"new_key": row_number == 1, "new_version": row_number == rank}
    ).select(*metrics)


def _repartition_by_salted_key(
    df: DataFrame, key: str, data_cols: list[str]
) -> DataFrame:
    """Repartition by key and ``slice``, a salt set only for heavy keys. Identical rows share a partition.

    The salt cannot separate exact duplicates, so heavily duplicated rows are pre-aggregated by summing their counters.
    """
    # A task buffers each row for the sort, and may buffer it again for the window.
    num_tasks = estimate_task_count(df, copies=2)
    heavy_keys = {}
    if not has_small_input(df):
        sample = materialize(
            df.select(*data_cols).sample(sample_fraction(df.sparkSession), seed=0)
        )
        heavy_keys = find_heavy_keys_in_sample(sample, key, tasks=num_tasks)
        if heavy_keys and (
            heavy_rows := find_heavy_keys_in_sample(sample, *data_cols, tasks=num_tasks)
        ):
            is_heavy_row = is_heavy(heavy_rows, *data_cols)
            aggregated = (
                df.filter(is_heavy_row)
                .groupBy(*data_cols)
                .agg(*sum_columns(*df.drop(*data_cols).columns))
            )
            df = df.filter(~is_heavy_row).unionByName(aggregated)
    salt = F.pmod(F.hash(*data_cols), F.lit(max(heavy_keys.values(), default=1)))
    salted = df.withColumn("slice", F.when(is_heavy(heavy_keys, key), salt))
    partition_cols = [key, "slice"] if heavy_keys else [key]
    return (
        salted.repartition(num_tasks, *partition_cols)
        if num_tasks
        else salted.repartition(*partition_cols)
    )
