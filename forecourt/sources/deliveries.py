"""Exactly-once incremental ingestion of an append-only source table into numbered batches.

Progress is tracked by the set of ingested files rather than a load-time watermark, so rows are ingested regardless
of their timestamps. Each run scans only the new files, once, and commits their batches together with that progress.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.sources.reader import Files, Sources
from forecourt.sources.stored import StoredTable

_HELD = "held"


class SourceBatches:
    """Persisted batches of one source table. ``transform`` selects the data a job needs and must keep ``loaded_at``."""

    def __init__(
        self,
        sources: Sources,
        table: str,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._sources = sources
        self._table = table
        self._prepare = transform
        self._taken = StoredTable(sources.spark, folder, partition_by="batch")

    @property
    def last_batch(self) -> int:
        """The latest batch id. Ids start at 1."""
        return self._taken.notes.get("last_batch", 0)

    def batch(self, batch_id: int) -> DataFrame:
        """Read one batch, scanning only its partition."""
        return self._taken.read([batch_id]).drop("batch")

    def take_new_rows(
        self, cutoffs: Sequence[date], defer_remaining: bool = False
    ) -> None:
        """Ingest unprocessed rows into new batches.

        Each new cutoff is a batch's exclusive upper bound on load time, and rows go to the first matching new batch.
        The remaining rows form one more batch, or are deferred to a later run if ``defer_remaining`` is set.
        """
        metadata = self._taken.notes
        files = self._sources.files(self._table)
        previous_cutoffs = metadata.get("borders", [])
        new_cutoffs = sorted(set(map(str, cutoffs)) - set(previous_cutoffs))
        if previous_cutoffs and new_cutoffs and new_cutoffs[0] < previous_cutoffs[-1]:
            raise ValueError(
                f"{self._taken.folder.location} was started with borders {previous_cutoffs}; new ones must follow"
            )
        should_flush_deferred = (
            bool(self._taken.layout.get(_HELD)) and not defer_remaining
        )
        if (
            files is not None
            and files == metadata.get("files")
            and not new_cutoffs
            and not should_flush_deferred
        ):
            return

        batch_cutoffs = (
            (new_cutoffs or previous_cutoffs[-1:]) if defer_remaining else new_cutoffs
        )
        batch_ids = [
            self.last_batch + 1 + offset
            for offset in range(len(batch_cutoffs) + (not defer_remaining))
        ]
        batch_expr = F.lit(_HELD if defer_remaining else str(batch_ids[-1]))
        for batch_id, cutoff in reversed(list(zip(batch_ids, batch_cutoffs))):
            batch_expr = F.when(
                F.col("loaded_at")
                >= timestamp_ntz_literal(datetime.fromisoformat(cutoff)),
                batch_expr,
            ).otherwise(str(batch_id))
        self._taken.replace_partitions(
            self._waiting_rows(files).withColumn("batch", batch_expr),
            [*batch_ids, _HELD],
            last_batch=self.last_batch + len(batch_ids),
            borders=previous_cutoffs + new_cutoffs,
            files=files,
        )

    def _waiting_rows(self, files: Files | None) -> DataFrame:
        source_df = self._prepare(self._sources[self._table])
        if not self._taken.exists:
            return source_df
        ingested_files = self._taken.notes["files"]
        deferred_df = self._taken.read([_HELD]).drop("batch")
        if (
            self._sources.is_folder
            and ingested_files is not None
            and ingested_files.items() <= files.items()
        ):
            return self._prepare(
                self._sources.in_files(
                    self._table, files.keys() - ingested_files.keys()
                )
            ).unionByName(deferred_df)

        # Files were rewritten or moved, or the source is not file-based, so fall back to a row-level diff.
        ingested_df = self._taken.read().drop("batch")
        if not ingested_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                f"{self._table} has lost rows that were already counted; start again in a new folder"
            )
        return source_df.exceptAll(ingested_df).unionByName(deferred_df)
