"""Jobs that update tables incrementally, one load batch at a time.

Each table commits its last completed batch number together with its data. Committed batches are skipped, so
rerunning an interrupted job resumes it, and later runs ingest only newly arrived rows.
If batches arrive as separate DataFrames, call ``upsert_activations`` or ``merge_daily_purchases`` with
each DataFrame and the next batch number.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import sum_money, sum_columns
from forecourt.functions.dates import month_label
from forecourt.operators.cohorts import first_activation
from forecourt.operators.facts import union_by_name
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize, resolve_output_folder
from forecourt.sources import Source, StoredTable, pin_parameters
from forecourt.sources.deliveries import SourceBatches

# Load-time boundaries between consecutive batches.
LOAD_BOUNDARIES = (date(2025, 1, 1), date(2025, 6, 1), date(2025, 10, 1))

_DAILY_KEY = ["tx_month", "user_id", "tx_date", "category"]
_TRANSACTION_KEY = [*_DAILY_KEY, "tx_id"]


def first_activation_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    borders: Sequence[date] = LOAD_BOUNDARIES,
    hold_rest: bool = False,
) -> DataFrame:
    """Incrementally upsert each user's activation date. Late-arriving rows can move the date earlier.

    New rows are split into batches by load time at ``borders``. Remaining rows form a final batch, or are deferred
    if ``hold_rest`` is set. A rerun on the same folder reads only new source files and continues the batch numbering;
    rows with a null or earlier load time go into the first new batch. A source with deleted rows is rejected.
    """
    folder = resolve_output_folder(spark, output, "activations")
    batches = _get_source_batches(
        Programme(spark, source, settings), "app_activity", ["activity_at"], folder
    )
    batches.take_new_rows(borders, hold_rest)
    for batch_id in range(
        _last_committed_batch(spark, folder, "activations") + 1, batches.last_batch + 1
    ):
        upsert_activations(folder, batches.batch(batch_id), batch_id)
    return StoredTable(spark, f"{folder}/activations").read().drop("month")


def daily_purchase_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    borders: Sequence[date] = LOAD_BOUNDARIES,
    hold_rest: bool = False,
) -> DataFrame:
    """Maintain purchase totals per user, day and category, merging late-arriving rows into existing totals.

    Batches are split as in ``first_activation_upsert``. A transaction id that appears in two batches is counted once.
    """
    folder = resolve_output_folder(spark, output, "daily_purchases")
    columns = ["tx_date", "category", "tx_id", "amount"]
    batches = _get_source_batches(
        Programme(spark, source, settings), "purchases", columns, folder
    )
    batches.take_new_rows(borders, hold_rest)
    for batch_id in range(
        _last_committed_batch(spark, folder, "totals", "seen_ids") + 1,
        batches.last_batch + 1,
    ):
        merge_daily_purchases(folder, batches.batch(batch_id), batch_id)
    return StoredTable(spark, f"{folder}/totals").read().drop("tx_month")


def upsert_activations(folder: str, activity_df: DataFrame, batch_id: int) -> None:
    """Upsert activations from one batch of app transactions into ``<folder>/activations``.

    The table is partitioned by activation month, and only partitions with changed rows are rewritten.
    """
    table = StoredTable(
        activity_df.sparkSession, f"{folder}/activations", partition_by="month"
    )
    if not _is_batch_pending(table, batch_id):
        return
    incoming_df = first_activation(activity_df).withColumns(
        {
            "inserted_batch": F.lit(batch_id),
            "updated_batch": F.lit(batch_id),
            "month": month_label(F.col("activated_on")),
        }
    )
    if not table.exists:
        table.replace(table.clustered(incoming_df), batch=batch_id)
        return

    existing_df = table.read().select(
        "user_id", F.struct("activated_on", "inserted_batch", "month").alias("known")
    )
    changes_df = materialize(
        incoming_df.join(existing_df, "user_id", "left")
        .filter("known IS NULL OR activated_on < known.activated_on")
        .withColumn(
            "inserted_batch", F.coalesce("known.inserted_batch", "inserted_batch")
        )
    )
    affected_months = _collect_distinct_months(
        changes_df.select(F.explode(F.array("month", "known.month")))
    )
    merged_df = (
        table.read(affected_months)
        .join(changes_df, "user_id", "left_anti")
        .unionByName(changes_df.drop("known"))
    )
    table.replace_partitions(
        table.clustered(merged_df), affected_months, batch=batch_id
    )


def merge_daily_purchases(folder: str, purchases_df: DataFrame, batch_id: int) -> None:
    """Merge one batch of in-scope purchases into ``<folder>/totals``, rewriting only the affected month partitions.

    Distinct counts are not additive, so ``<folder>/seen_ids`` tracks the transaction ids already counted for each
    day and the batch that counted them.
    """
    spark = purchases_df.sparkSession
    totals = StoredTable(spark, f"{folder}/totals", partition_by="tx_month")
    seen_ids = StoredTable(spark, f"{folder}/seen_ids", partition_by="tx_month")
    if not _is_batch_pending(totals, batch_id) and not _is_batch_pending(
        seen_ids, batch_id
    ):
        return
    transactions_df = materialize(
        purchases_df.withColumn("tx_month", month_label(F.col("tx_date")))
        .groupBy(*_TRANSACTION_KEY)
        .agg(F.count("*").alias("purchase_rows"), F.sum("amount").alias("spend"))
    )
    affected_months = _collect_distinct_months(transactions_df.select("tx_month"))
    seen_df = (
        seen_ids.read(affected_months).filter(F.col("batch") < batch_id)
        if seen_ids.exists
        else transactions_df.limit(0)
    )
    incoming_df = materialize(
        transactions_df.join(
            seen_df.select(*_TRANSACTION_KEY, F.lit(True).alias("counted")),
            _TRANSACTION_KEY,
            "left",
        ).withColumn(
            "tx_count", F.expr("bigint(tx_id IS NOT NULL AND counted IS NULL)")
        )
    )

    def merge_totals() -> None:
        partial_totals_df = incoming_df.withColumn("last_batch", F.lit(batch_id))
        if totals.exists:
            partial_totals_df = union_by_name(
                partial_totals_df, totals.read(affected_months)
            )
        merged_df = partial_totals_df.groupBy(*_DAILY_KEY).agg(
            *sum_columns("purchase_rows", "tx_count"),
            sum_money("spend").alias("spend"),
            F.max("last_batch").alias("last_batch"),
        )
        totals.replace_partitions(
            totals.clustered(merged_df), affected_months, batch=batch_id
        )

    def append_seen_ids() -> None:
        new_ids_df = incoming_df.filter("tx_count = 1").select(
            *_TRANSACTION_KEY, F.lit(batch_id).alias("batch")
        )
        seen_ids.append(seen_ids.clustered(new_ids_df), batch=batch_id)

    writes = {merge_totals: totals, append_seen_ids: seen_ids}
    run_in_parallel(
        spark,
        [
            write
            for write, table in writes.items()
            if _is_batch_pending(table, batch_id)
        ],
    )


def _get_source_batches(
    programme: Programme, table: str, columns: Sequence[str], folder: str
) -> SourceBatches:
    def select_attributed_rows(df: DataFrame) -> DataFrame:
        return (
            programme.over({table: df})
            .attributed(table)
            .select("user_id", *columns, "loaded_at")
        )

    pin_parameters(
        programme.spark,
        folder,
        {"follows": table, **programme.settings.describe("codes")},
    )
    return SourceBatches(
        programme.sources, table, f"{folder}/deliveries", select_attributed_rows
    )


def _last_committed_batch(spark: SparkSession, folder: str, *tables: str) -> int:
    """Return the latest batch number committed to all the given tables."""
    return min(
        StoredTable(spark, f"{folder}/{name}").notes.get("batch", 0) for name in tables
    )


def _is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    last_committed = table.notes.get("batch", 0)
    if batch_id > last_committed + 1:
        raise ValueError(
            f"batch {batch_id} cannot follow batch {last_committed} in {table.folder.location}"
        )
    return batch_id > last_committed


def _collect_distinct_months(months_df: DataFrame) -> list[str]:
    return [month for (month,) in months_df.dropna().distinct().collect()]
