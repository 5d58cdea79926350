"""Test helpers for building small source datasets and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.operators.skew import MIN_HEAVY_ROWS_OPTION
from forecourt.sources.schemas import ALL_SCHEMAS
from forecourt.statements import sql_statement

Record = dict[str, Any]

# Force small tables through the large-input code paths: disable auto-broadcast and lower the skew threshold to 20 rows.
LARGE_INPUT_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_HEAVY_ROWS_OPTION: 20,
}

# A session time zone with a large UTC offset and daylight saving time.
OTHER_TIME_ZONE = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def sample_tables_path(scale: str) -> str:
    """Return the path to the sample tables for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def format_user_key(user_id: int) -> str:
    """Format a user ID as a canonical user key."""
    return f"Customer#{user_id:09d}"


def make_purchase(
    user: int | str | None, tx_id: str | None, tx_date: str | None, **overrides: Any
) -> Record:
    """Build a purchase row, defaulting to an in-scope cash fuel purchase at noon. ``time`` sets the time of day."""
    time = overrides.pop("time", "12:00")
    return {
        "user_key": format_user_key(user) if isinstance(user, int) else user,
        "tx_id": tx_id,
        "tx_date": tx_date,
        "tx_at": tx_date and time and f"{tx_date} {time}",
        "merchant": "FUEL",
        "channel": "TILL",
        "account_type": "PERSON",
        "site": "S1",
        "payment_method": "CASH",
        "amount": 10,
    } | overrides


def arrow_table(
    table: str, rows: Iterable[Sequence[Any] | Mapping[str, Any]]
) -> pa.Table:
    """Build a source table from mappings or column-ordered rows. Missing values are null; dates may be ISO strings."""
    schema = to_arrow_schema(ALL_SCHEMAS[table])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    columns = {
        field.name: [_coerce_value(row.get(field.name), field.type) for row in records]
        for field in schema
    }
    return pa.table(columns, schema=schema)


def write_sources(
    folder: Path, **tables: Iterable[Sequence[Any] | Mapping[str, Any]]
) -> str:
    """Write all source tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_SCHEMAS | tables:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


class LandingZone:
    """Source table directories that receive Parquet files incrementally."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        for table in ALL_SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)

    def deliver(
        self, table: str, rows: Iterable[Sequence[Any] | Mapping[str, Any]]
    ) -> None:
        """Append rows to a table as a new Parquet file."""
        table_path = self.folder / f"{table}.parquet"
        pq.write_table(
            arrow_table(table, rows),
            table_path / f"{len(list(table_path.iterdir()))}.parquet",
        )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``scanned``, ``shuffled`` and ``written`` by Spark stages run inside the ``with`` block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        try:
            stage = context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            # In long sessions the status store evicts skipped stages early. They processed no rows.
            continue
        metrics.update(
            scanned=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> dict[Callable, Future]:
    """Run the ``job`` of each selected test that uses the calling fixture, and return completed futures by job.

    Jobs run concurrently because small jobs leave most cores idle. A job's exception is raised in its own test.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in dict.fromkeys(jobs)
        }


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a folder."""
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def run_job_sql(folder: str, name: str) -> pa.Table:
    """Run a job's reference SQL against the source tables in a folder."""
    return run_sql(folder, sql_statement(name))


def collect_records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_user(df: DataFrame) -> dict[int, Record]:
    """Collect a DataFrame's rows keyed by ``user_id``, which must be unique."""
    rows = collect_records(df)
    rows_by_user = {row["user_id"]: row for row in rows}
    assert len(rows_by_user) == len(rows)
    return rows_by_user


def sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    left, right = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in left.schema] == [
        (field.name, field.type) for field in right.schema
    ]
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, expected {right.num_rows}"
    for actual_row, expected_row in zip(sorted_tuples(left), sorted_tuples(right)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute AUC as the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    values = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(values[is_positive][:, None] - values[~is_positive]).mean() + 1) / 2
    )


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session options, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
