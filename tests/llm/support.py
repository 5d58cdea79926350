"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.skew import MAX_LOOKUP_BYTES_OPTION
from forecourt.runtime import literal_frame
from forecourt.statements import sql_statement
from tests.support import LARGE_INPUT_OPTIONS

# Forces every lookup onto the code path for tables that are too large to broadcast.
NO_BROADCASTS = LARGE_INPUT_OPTIONS | {MAX_LOOKUP_BYTES_OPTION: -1}

# Column names that the operators use internally.
CLASHING_NAMES = "row id node root bucket group count term position word score strength prompt new edits kind".split()

Document = tuple[int | None, str | None]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with skewed word frequencies: a few words are common and most are rare."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank and very long texts, a duplicate row and a null id."""
    long_text = random_text(4, 60_000)
    duplicate_row = (5, "Twice the same row, with É and 😀")
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, long_text),
        duplicate_row,
        duplicate_row,
        (None, "no id"),
        (6, "x" * 99_999),
    ]


def make_documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id``, ``text`` and extra columns that collide with internal names."""
    df = literal_frame(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def write_tables(source_dir: Path, **tables: dict[str, list]) -> str:
    """Write each table, given as a dict of columns, to Parquet and return the source directory."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), source_dir / f"{name}.parquet")
    return str(source_dir)


def run_job_sql(source_dir: str, job_name: str) -> pa.Table:
    """Run a job's SQL statement in DuckDB against the tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql_statement(job_name)).to_arrow_table()


def column_by_id(source_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a source table into a dict keyed by ``doc_id``."""
    table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
