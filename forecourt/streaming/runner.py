"""Run a streaming query that upserts each micro-batch into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.operators.skew import lookup_join
from forecourt.runtime import (
    materialize,
    materialize_as_table,
    resolve_output_folder,
    has_small_input,
)
from forecourt.sources import StoredTable, pin_parameters


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    With an ``interval``, such as ``"5 minutes"``, the job runs until it is stopped. Without one, it processes
    all available files and returns. ``files_per_batch`` limits the number of files in each micro-batch.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with access to the job's stored tables as of the previous batch."""

    rows: DataFrame
    number: int
    folder: str

    def table(
        self, name: str = "result", partition_by: str | None = None
    ) -> StoredTable:
        """Return one of the job's stored tables by name."""
        return StoredTable(
            self.rows.sparkSession, f"{self.folder}/{name}", partition_by
        )

    def is_new_to(self, table: StoredTable) -> bool:
        """Return True if this batch is not yet committed to the table. Spark may replay the last batch on restart."""
        if table.exists and table.notes["batch"] > self.number:
            raise ValueError(
                f"{table.folder.location} is ahead of its checkpoint; restore that or use a new folder"
            )
        return not table.exists or table.notes["batch"] < self.number

    def earlier_rows(
        self, keys_df: DataFrame, name: str = "result"
    ) -> DataFrame | None:
        """Return a table's pre-batch rows for the given keys, even on replay, or None for the first batch."""
        table = self.table(name)
        if not self.is_new_to(table):
            table = StoredTable(
                table.spark, table.folder.location, version=table.version - 1
            )
        return table.read_keys(keys_df) if table.exists else None

    def partners_in(self, lookup_df: DataFrame, join_key: str) -> DataFrame:
        """Filter a large lookup table to this batch's join keys to avoid shuffling unmatched rows in every batch."""
        if has_small_input(lookup_df):
            return lookup_df
        keys_df = materialize(self.rows.select(join_key).distinct())
        return materialize_as_table(
            lookup_join(lookup_df, keys_df, join_key, how="left_semi")
        )

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert into one of the job's state tables, unless this batch is already committed to it."""
        if self.is_new_to(table := self.table(name)):
            table.upsert(df, key_cols, batch=self.number)

    def merged_with_result(
        self, df: DataFrame, key_cols: Sequence[str], agg_exprs: Sequence[Column]
    ) -> DataFrame:
        """Merge partial aggregates in ``df`` with the existing result rows for the same keys, using ``agg_exprs``."""
        totals_df = df.groupBy(*key_cols).agg(*agg_exprs)
        if not self.table().exists:
            return totals_df
        totals_df = materialize(totals_df)
        return (
            totals_df.unionByName(self.earlier_rows(totals_df.select(*key_cols)))
            .groupBy(*key_cols)
            .agg(*agg_exprs)
        )


def job_folder(
    spark: SparkSession,
    output: str | None,
    job_name: str,
    parameters: dict[str, object],
) -> str:
    """Resolve a job's output directory and pin its parameters. State cannot be reused across jobs or parameters."""
    folder = resolve_output_folder(spark, output, job_name)
    pin_parameters(spark, folder, {"job": job_name, **parameters})
    return folder


def run_streaming_upsert(
    stream_df: DataFrame,
    folder: str,
    key_cols: Sequence[str],
    pace: Pace,
    transform_batch: Callable[[MicroBatch], DataFrame] = lambda batch: batch.rows,
    deleted: Column | None = None,
) -> DataFrame:
    """Apply ``transform_batch`` to each micro-batch, upsert the output into ``<folder>/result`` and return that table.

    Spark stores offsets and state in ``<folder>/checkpoint``, and the table records the last committed batch ID,
    giving exactly-once semantics across restarts. There is no watermark, so late data is never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, folder)
        result_table = batch.table()
        if batch.is_new_to(result_table):
            result_table.upsert(
                transform_batch(batch), key_cols, deleted, batch=batch_id
            )
        else:
            # A replayed batch must still be executed so that Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()

    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not StoredTable(spark, f"{folder}/result").exists:
        process_batch(spark.createDataFrame([], stream_df.schema).limit(0), -1)
    return StoredTable(spark, f"{folder}/result").read()
