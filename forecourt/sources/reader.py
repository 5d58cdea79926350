"""Read source tables as batch or streaming DataFrames and validate them against their declared schemas."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from forecourt.config import SourceNames
from forecourt.runtime import run_in_parallel
from forecourt.sources.files import Folder, escaped
from forecourt.sources.schemas import (
    ALL_SCHEMAS,
    ID_COLUMNS,
    SCHEMAS,
    SchemaError,
    check_schema,
)

CATALOG_PREFIX = "catalog:"

# Maps each file path to a signature that changes when the file is modified.
Files = dict[str, str]

Source = str | Mapping[str, DataFrame]


class Sources:
    """Reader for the raw source tables of a single run.

    ``source`` is one of:

    * a directory containing ``<table>.parquet`` entries, each a file or a (partitioned) directory;
    * ``catalog:<database>``, for catalog tables or views with matching names;
    * a mapping from table name to DataFrame, for any other format.

    ``names`` maps declared table and column names to their names in the source, where they differ.
    """

    def __init__(
        self, spark: SparkSession, source: Source, names: SourceNames = SourceNames()
    ) -> None:
        _validate_source_names(names)
        self.spark = spark
        self._names = names
        self._source = (
            source if isinstance(source, Mapping) else str(source).rstrip("/")
        )
        self._opened: dict[str, DataFrame] = {}

    @property
    def location(self) -> str | None:
        """The source location, or None if the tables were passed in as DataFrames."""
        return None if isinstance(self._source, Mapping) else self._source

    @property
    def is_folder(self) -> bool:
        """Whether the source is a directory of Parquet tables."""
        return self.location is not None and not self.location.startswith(
            CATALOG_PREFIX
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table's declared columns. Files are listed once, so all readers in a run see the same rows."""
        if table not in self._opened:
            self._opened[table] = self._checked(table, self._read(table))
        return self._opened[table]

    def check(self, *tables: str) -> None:
        """Validate the given tables (all nine by default) so the run fails fast on a schema mismatch."""
        pending = [table for table in tables or SCHEMAS if table not in self._opened]
        run_in_parallel(
            self.spark, [partial(self.__getitem__, table) for table in pending]
        )

    def files(self, table: str) -> Files | None:
        """Return a table's input files for this run, or None if its contents cannot be determined from files."""
        paths = (
            [unquote(uri).rpartition("/") for uri in self[table].inputFiles()]
            if self.location
            else []
        )
        if not paths and not self.is_folder:
            return None
        signatures = {
            parent: Folder(self.spark, parent).stamps()
            for parent in {parent for parent, _, _ in paths}
        }
        return {
            f"{parent}/{name}": signatures[parent][name] for parent, _, name in paths
        }

    def in_files(self, table: str, paths: Collection[str]) -> DataFrame:
        """Read a subset of a table's ``files`` from a directory source."""
        if not paths:
            return self[table].limit(0)
        reader = self.spark.read.schema(self._read(table).schema).option(
            "basePath", self._path(table)
        )
        return self._checked(table, reader.parquet(*map(escaped, paths)))

    def fingerprint(self, *tables: str) -> str | None:
        """Hash the input file metadata of the given tables (all nine by default). Return None if unavailable."""
        self.check(*tables)
        files = [self.files(table) for table in tables or SCHEMAS]
        payload = json.dumps(
            [self.location, files, self._names.tables, self._names.columns],
            sort_keys=True,
        )
        return None if None in files else hashlib.sha256(payload.encode()).hexdigest()

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming files. The landing directory may initially be empty."""
        if isinstance(self._source, Mapping):
            return self[table]
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._source.startswith(CATALOG_PREFIX):
            return self._checked(table, reader.table(self._catalog_name(table)))
        folder = Folder(self.spark, self._source)
        name = f"{self._name(table)}.parquet"
        is_single_file = folder.is_file(name)
        if is_single_file or folder.last_name(name):
            self.check(table)
        schema = self._read(table).schema if self._is_mapped(table) else SCHEMAS[table]
        # The streaming file source requires a directory or a glob, so wrap a single file in a glob pattern.
        path_pattern = f"{{{name}}}" if is_single_file else name
        return self._checked(
            table, reader.schema(schema).parquet(folder.path(path_pattern))
        )

    def _read(self, table: str) -> DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[table]
        if self._source.startswith(CATALOG_PREFIX):
            return self.spark.table(self._catalog_name(table))
        path = self._path(table)
        df = self.spark.read.parquet(path)
        if self.spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "true":
            return df
        # With NTZ inference disabled, all Parquet timestamps are read as TimestampType, so request NTZ explicitly.
        dtypes = {field.name: field.dataType for field in df.schema}
        dtypes |= {
            name: TimestampNTZType()
            for name, dtype in dtypes.items()
            if dtype == TimestampType()
        }
        return self.spark.read.schema(
            StructType([StructField(*field) for field in dtypes.items()])
        ).parquet(path)

    def _is_mapped(self, table: str) -> bool:
        return table in self._names.tables or table in self._names.columns

    def _name(self, table: str) -> str:
        return self._names.tables.get(table, table)

    def _path(self, table: str) -> str:
        return f"{self._source}/{self._name(table)}.parquet"

    def _catalog_name(self, table: str) -> str:
        database = self._source.removeprefix(CATALOG_PREFIX)
        name = self._name(table)
        return f"{database}.{name}" if database and "." not in name else name

    def _checked(self, table: str, df: DataFrame) -> DataFrame:
        expected_schema = ALL_SCHEMAS[table]
        if self._is_mapped(table):
            df = _conform_to_schema(
                df, expected_schema, self._names.columns.get(table, {})
            )
        check_schema(table, df.schema)
        return (
            df
            if df.columns == expected_schema.names
            else df.select(*expected_schema.names)
        )


def _validate_source_names(names: SourceNames) -> None:
    for table in (*names.tables, *names.columns):
        if table not in ALL_SCHEMAS:
            raise SchemaError(f"there is no source table {table} to rename")
        if unknown_columns := set(names.columns.get(table, ())) - set(
            ALL_SCHEMAS[table].names
        ):
            raise SchemaError(f"{table} has no column {min(unknown_columns)} to rename")


def _conform_to_schema(
    df: DataFrame, expected_schema: StructType, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename columns, cast IDs and add a null ``loaded_at`` if missing. Other mismatches are left to validation."""
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for target_field in expected_schema:
        source_field = source_fields.get(
            column_mapping.get(target_field.name, target_field.name).lower()
        )
        if source_field is not None:
            column = F.col("`" + source_field.name.replace("`", "``") + "`")
            is_id = target_field.name in ID_COLUMNS and _is_id_type(
                source_field.dataType
            )
            columns.append(
                (column.try_cast(target_field.dataType) if is_id else column).alias(
                    target_field.name
                )
            )
        elif (
            target_field.name == "loaded_at" and target_field.name not in column_mapping
        ):
            columns.append(
                F.lit(None).cast(target_field.dataType).alias(target_field.name)
            )
    return df.select(*columns)


def _is_id_type(dtype: DataType) -> bool:
    return (
        dtype.scale == 0
        if isinstance(dtype, DecimalType)
        else isinstance(dtype, IntegralType | StringType)
    )
