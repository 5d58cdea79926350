"""Versioned Parquet tables with atomic commits.

Overwriting plain Parquet is not atomic: an interrupted run leaves neither the old data nor the new.
Instead, each write goes to a new subdirectory, then commits a manifest listing the table's segments::

    <folder>/data/<version>-<random>/part-*.parquet
    <folder>/versions/<version>.json

Readers use the latest manifest. Progress metadata is committed in the same manifest, so data and progress stay
consistent after a failure. Old versions are never deleted here; ``StoredTable.superseded`` lists the paths
eligible for cleanup. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.skew import lookup_join
from forecourt.runtime import materialize
from forecourt.sources.files import Folder, require_plain_path

# Each append or upsert adds a segment to a partition. Once this many are similar in size, the next write compacts them.
MAX_SEGMENTS = 8

_DATA_NAME_PATTERN = re.compile(r"(?P<version>\d{8})-[0-9a-f]{8}")
_UNPARTITIONED = ""
_VERSION, _DELETED = "_version", "_deleted"

Layout = dict[str, list[str]]


class VersionedFolder:
    """A directory whose contents are defined by its latest manifest, or by the manifest for ``version``."""

    def __init__(
        self, spark: SparkSession, location: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, require_plain_path(location))
        self.version = self._newest_version() if version is None else version
        self.record: dict[str, Any] = {}
        if self.exists:
            self.record = json.loads(
                self.folder.read_text(self._record_name(self.version))
            )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    def require(self) -> dict[str, Any]:
        """The current record, or ``FileNotFoundError`` if nothing has been stored."""
        if not self.exists:
            raise FileNotFoundError(
                f"nothing has been stored in {self.folder.location}"
            )
        return self.record

    def new_data_name(self) -> str:
        """Return a unique subdirectory name for the next version. Readers ignore it until a manifest references it."""
        return f"data/{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, manifest: dict[str, Any]) -> None:
        """Commit a manifest as the next version."""
        manifest_json = json.dumps(manifest, indent=1, default=str)
        self.folder.create_text(self._record_name(self.version + 1), manifest_json)
        self.version, self.record = self.version + 1, json.loads(manifest_json)

    def _newest_version(self) -> int:
        latest_filename = self.folder.last_name("versions")
        return int(latest_filename.removesuffix(".json")) if latest_filename else 0

    @staticmethod
    def _record_name(version: int) -> str:
        return f"versions/{version:08d}.json"


class StoredTable(VersionedFolder):
    """A result table, optionally partitioned by one column. Extra keyword arguments to a write become ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        version: int | None = None,
    ) -> None:
        super().__init__(spark, location, version)
        self.partition_by = partition_by or self.record.get("partition_by")

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata from the latest write, such as job parameters or the last completed batch ID."""
        return self.record.get("notes", {})

    @property
    def layout(self) -> Layout:
        """Mapping from partition value to its segment directories."""
        return self.record.get("layout", {})

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        selected = (
            self.layout if partitions is None else {str(value) for value in partitions}
        )
        return self._current(
            self._scan(
                name
                for value in sorted(selected)
                for name in self.layout.get(value, [])
            )
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows of an upserted table matching ``keys_df``, which contains some or all key columns.

        Rows are filtered at the scan, before deduplication by version, so only matching rows are shuffled.
        Segments outside the min/max range of the keys, such as those from earlier weeks, are skipped.
        """
        keys_df, segments_df = materialize(keys_df.distinct()), self._scan(
            self.layout[_UNPARTITIONED]
        )
        bounds_df = keys_df.select(
            *(
                F.array(F.min(c), F.max(c)).cast("array<string>")
                for c in keys_df.columns
            )
        )
        for (name, dtype), bounds in zip(keys_df.dtypes, bounds_df.first()):
            segments_df = segments_df.filter(
                F.col(name).between(*(F.lit(bound).cast(dtype) for bound in bounds))
            )
        return self._current(
            lookup_join(segments_df, keys_df, *keys_df.columns, how="left_semi")
        )

    def clustered(self, rows: DataFrame, within: Column | None = None) -> DataFrame:
        """Rebalance rows for writing, so a small partition produces one file and a large one is split across tasks.

        Splitting large partitions requires adaptive query execution (AQE), so this is a no-op when AQE is disabled.
        AQE never splits rows from the same map task and uses compressed sizes, so pass ``within`` to split further.
        """
        if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
            return rows
        if within is None:
            return rows.hint("rebalance", self.partition_by)
        return (
            rows.withColumn("_within", within)
            .hint("rebalance", self.partition_by, "_within")
            .drop("_within")
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(rows, self._write(rows), notes)

    @contextmanager
    def replacing(
        self, rows: DataFrame, temp_partitions: Iterable[str]
    ) -> Iterator[DataFrame]:
        """Like ``replace``, but yield the rows in ``temp_partitions`` and discard them when the context exits.

        This splits a source in a single pass. The write is committed only if the ``with`` block succeeds.
        """
        new_layout = self._write(rows)
        temp_segments = [
            name for value in temp_partitions for name in new_layout.pop(value, [])
        ]
        try:
            yield self._scan(temp_segments, rows.schema)
        finally:
            for name in temp_segments:
                self.folder.discard(name)
        self._publish(rows, new_layout, {})

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[object], **notes: Any
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any listed partitions that receive no rows."""
        new_layout = self._write(rows)
        self._publish(
            rows,
            self._extended(new_layout, replacing=[*partitions, *new_layout]),
            notes,
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows to the table."""
        segments_to_compact = self._due_for_folding()
        if segments_to_compact:
            rows = rows.unionByName(self._scan(segments_to_compact))
        self._publish(
            rows, self._extended(self._write(rows), folded=segments_to_compact), notes
        )

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        deleted: Column | None = None,
        **notes: Any,
    ) -> None:
        """Upsert rows on the unique key ``key_cols``, deleting the keys of rows where ``deleted`` is true.

        Only changed rows are written, so the cost usually scales with the size of the change rather than the table.
        """
        if self.partition_by or (self.exists and self.record["key"] != list(key_cols)):
            raise ValueError(
                f"{self.folder.location} does not hold an undivided table keyed by {list(key_cols)}"
            )
        is_deleted = (
            F.lit(False) if deleted is None else F.coalesce(deleted, F.lit(False))
        )
        changes_df = rows.withColumns(
            {_VERSION: F.lit(self.version + 1), _DELETED: is_deleted}
        )
        segments_to_compact = self._due_for_folding()
        if segments_to_compact:
            changes_df = _get_latest_changes(
                changes_df.unionByName(self._scan(segments_to_compact)), key_cols
            )
        if segments_to_compact == self.layout.get(_UNPARTITIONED):
            changes_df = changes_df.filter(~F.col(_DELETED))
        self._publish(
            changes_df,
            self._extended(self._write(changes_df), folded=segments_to_compact),
            notes,
            key_cols,
        )

    def superseded(self) -> list[str]:
        """List data paths the current version no longer references. Readers of older versions may still need them."""
        referenced_dirs = {
            name.split("/")[1] for names in self.layout.values() for name in names
        }
        matches = filter(
            None, map(_DATA_NAME_PATTERN.fullmatch, self.folder.names("data"))
        )
        candidate_dirs = [
            match.string for match in matches if int(match["version"]) <= self.version
        ]
        return [
            self.folder.path(f"data/{name}")
            for name in candidate_dirs
            if name not in referenced_dirs
        ]

    def _current(self, rows: DataFrame) -> DataFrame:
        if not self.record["key"]:
            return rows
        if len(self.layout[_UNPARTITIONED]) > 1:
            rows = _get_latest_changes(rows, self.record["key"])
        return rows.filter(~F.col(_DELETED)).drop(_VERSION, _DELETED)

    def _scan(
        self, segments: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(self.require()["schema"])
        paths = [self.folder.path(name) for name in segments]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame) -> Layout:
        data_dir = self.new_data_name()
        if not self.partition_by:
            rows.write.parquet(self.folder.path(data_dir))
            return {_UNPARTITIONED: [data_dir]}
        # Partition by a copy of the column, so the original is still present when a partition is read on its own.
        partition_col = f"by_{self.partition_by}"
        output_df = rows.withColumn(
            partition_col, F.col(self.partition_by).cast("string")
        )
        output_df.write.partitionBy(partition_col).parquet(self.folder.path(data_dir))
        return {
            unquote(subdir.split("=")[1]): [f"{data_dir}/{subdir}"]
            for subdir in self.folder.names(data_dir)
        }

    def _due_for_folding(self) -> list[str]:
        """Select the segments to compact.

        Leading segments larger than all later ones combined are skipped, so small changes never rewrite a large base.
        """
        segments_to_compact = []
        for segments in self.layout.values():
            sizes = (
                [self.folder.size(name) for name in segments]
                if len(segments) >= MAX_SEGMENTS
                else []
            )
            while sizes and sizes[0] > sum(sizes[1:]):
                sizes.pop(0)
            segments_to_compact += (
                segments[-len(sizes) :] if len(sizes) >= MAX_SEGMENTS else []
            )
        return segments_to_compact

    def _extended(
        self,
        new_layout: Layout,
        replacing: Iterable[object] = (),
        folded: Sequence[str] = (),
    ) -> Layout:
        retained = {
            value: [name for name in names if name not in folded]
            for value, names in self.layout.items()
        }
        retained |= {str(value): [] for value in replacing}
        return retained | {
            value: retained.get(value, []) + names
            for value, names in new_layout.items()
        }

    def _publish(
        self,
        rows: DataFrame,
        layout: Layout,
        notes: dict[str, Any],
        key_cols: Sequence[str] = (),
    ) -> None:
        self.commit(
            {
                "notes": notes,
                "partition_by": self.partition_by,
                "key": list(key_cols),
                "layout": layout,
                "schema": rows.schema.jsonValue(),
            }
        )


def pin_parameters(
    spark: SparkSession, folder: str, parameters: dict[str, Any]
) -> None:
    """Persist a resumable job's parameters, and raise if they differ on resume to avoid mixing incompatible results."""
    pinned = VersionedFolder(spark, f"{folder}/parameters")
    if not pinned.exists:
        pinned.commit(parameters)
    elif pinned.record != parameters:
        mismatched = {
            name: value
            for name, value in pinned.record.items()
            if parameters.get(name) != value
        }
        raise ValueError(
            f"{folder} was started with {mismatched}; use those or a new folder"
        )


def _get_latest_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Assumes at most one row per key in each segment."""
    max_version = F.max(_VERSION).over(Window.partitionBy(*key_cols))
    return (
        changes_df.withColumn("_latest", max_version)
        .filter(F.col(_VERSION) == F.col("_latest"))
        .drop("_latest")
    )
