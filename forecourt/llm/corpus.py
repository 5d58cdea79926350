"""Shared helpers for corpus operators: reading tables, excluding documents and sampling labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.skew import lookup_join
from forecourt.runtime import materialize_as_table

NUM_FOLDS = 5


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table at ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold out of ``NUM_FOLDS``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id``, preserving all columns."""
    keyed = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return lookup_join(
        keyed,
        materialize_as_table(rejected.select("doc_id")),
        "doc_id",
        how="left_anti",
    ).select("row.*")


def sample_labels(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample at most ``per_class`` rows of ``(doc_id, label)`` for each of the labels 0 and 1.

    Rows are sampled by a hash of their id, so the result does not depend on partitioning. Other label values,
    nulls and labels without a matching document are ignored, and duplicate rows count once.
    """
    labelled = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    labelled = labelled.join(
        select_texts(docs).select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    negative, positive = (
        labelled.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    return negative.union(positive)
