"""Handles data skew so that a heavy key, such as a house card, does not overload a single task.

Heavy keys are detected by sampling. The sample only selects the execution strategy for a key: every strategy is
exact and processes every row, so a false negative or false positive affects run time but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.shuffles import repartition_by_key
from forecourt.runtime import has_small_input

# Session option: a key with fewer rows than this is not treated as heavy, regardless of its share of the table.
MIN_HEAVY_ROWS_OPTION = "spark.forecourt.minHeavyKeyRows"
DEFAULT_MIN_HEAVY_ROWS = 25_000

# Session option: a lookup table larger than this uses a shuffle join instead of a broadcast join.
MAX_LOOKUP_BYTES_OPTION = "spark.forecourt.maxLookupBytes"
DEFAULT_MAX_LOOKUP_BYTES = 48 << 20

# Only the heaviest keys are salted. Any remaining key holds less than 1/4096 of the rows.
MAX_HEAVY_KEYS = 4096

# The sample is sized so that the smallest heavy key is expected to appear this many times.
MIN_HEAVY_KEY_SAMPLES = 50

# A key is heavy above a quarter of the average shuffle partition size, and is split into salt buckets of that size.
SALT_BUCKETS_PER_PARTITION = 4

# Maps each heavy key's 64-bit hash to its number of salt buckets.
HeavyKeys = Mapping[int, int]


def min_heavy_rows(spark: SparkSession) -> int:
    """Return the session's minimum row count for a heavy key."""
    return int(spark.conf.get(MIN_HEAVY_ROWS_OPTION, str(DEFAULT_MIN_HEAVY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def find_heavy_keys(
    df: DataFrame, *key_cols: str, tasks: int | None = None
) -> HeavyKeys:
    """Find the keys that would overload a task. Runs a Spark job over a sample unless the input is small.

    Pass ``tasks`` if the rows may be distributed across more tasks than the session's shuffle partition count.
    """
    if has_small_input(df):
        return {}
    sample_df = df.select(*key_cols).sample(sample_fraction(df.sparkSession), seed=0)
    return find_heavy_keys_in_sample(sample_df, *key_cols, tasks=tasks)


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction that ``find_heavy_keys_in_sample`` expects."""
    return min(1.0, MIN_HEAVY_KEY_SAMPLES / min_heavy_rows(spark))


def find_heavy_keys_in_sample(
    sample_df: DataFrame, *key_cols: str, tasks: int | None = None
) -> HeavyKeys:
    """Find heavy keys as ``find_heavy_keys`` does, reusing a sample that the caller drew during another scan."""
    spark = sample_df.sparkSession
    min_count = min_heavy_rows(spark) * sample_fraction(spark)
    frequent_df = (
        sample_df.select(F.xxhash64(*key_cols).alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= min_count)
    )
    key_counts = dict(frequent_df.orderBy(F.desc("count")).take(MAX_HEAVY_KEYS + 1))
    bucket_size = max(
        min_count,
        key_counts.pop(None, 0)
        / (SALT_BUCKETS_PER_PARTITION * max(shuffle_partitions(spark), tasks or 0)),
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in key_counts.items()
        if count > bucket_size
    }


def is_heavy(heavy_keys: HeavyKeys, *key_cols: str) -> Column:
    """Return a predicate for rows whose key is in ``heavy_keys``. Never null, even for a null key."""
    # A SQL string sends the list to the JVM in one call instead of several per key.
    columns = ", ".join(f"`{name}`" for name in key_cols)
    hashes = ", ".join(f"{key_hash}L" for key_hash in heavy_keys)
    return F.expr(f"xxhash64({columns}) IN ({hashes})") if heavy_keys else F.lit(False)


def transform_by_key(
    df: DataFrame,
    key_col: str,
    transform: Callable[[DataFrame], DataFrame],
    transform_heavy: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a chain of aggregations and windows that are all keyed by ``key_col`` plus additional columns.

    Non-heavy keys are repartitioned once by ``key_col``, after which no step needs another shuffle.
    Heavy keys skip that repartition, so each step pre-aggregates them and shuffles by its own finer-grained key.
    """
    heavy_keys = find_heavy_keys(df, key_col)
    if not heavy_keys:
        return transform(df.repartition(key_col))
    non_heavy_df = transform(
        df.filter(~is_heavy(heavy_keys, key_col)).repartition(key_col)
    )
    return non_heavy_df.unionByName(
        (transform_heavy or transform)(df.filter(is_heavy(heavy_keys, key_col)))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_heavy: HeavyKeys | None = None,
    right_heavy: HeavyKeys | None = None,
    tasks: int | None = None,
    slice_column: str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting heavy keys and replicating their matching rows to every salt bucket.

    The left side's heavy keys are detected unless provided. The right side is split only on the keys in
    ``right_heavy``, which requires an inner join. Other keys join as usual and are never replicated.

    ``tasks`` sets the number of tasks. ``slice_column`` retains each row's salt, so that grouping by key and
    salt can reuse the join's shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_heavy and how != "inner"
    ):
        raise ValueError(
            f"a {how} join would repeat the rows that are copied to several slices"
        )
    if any(left.schema[name].dataType != right.schema[name].dataType for name in on):
        raise ValueError(
            "keys are recognised by their hash, so they need the same type on both sides"
        )
    left_heavy = (
        find_heavy_keys(left, *on, tasks=tasks) if left_heavy is None else left_heavy
    )
    right_heavy = {
        key_hash: num_buckets
        for key_hash, num_buckets in (right_heavy or {}).items()
        if key_hash not in left_heavy
    }
    if not left_heavy and not right_heavy:
        joined_df = repartition_by_key(left, tasks, *on).join(
            repartition_by_key(right, tasks, *on), list(on), how
        )
        return (
            joined_df.withColumn(slice_column, F.lit(0)) if slice_column else joined_df
        )
    salted_left_df = repartition_by_key(
        _with_salt(left, on, split=left_heavy, copied=right_heavy), tasks, *on, "_salt"
    )
    salted_right_df = repartition_by_key(
        _with_salt(right, on, split=right_heavy, copied=left_heavy), tasks, *on, "_salt"
    )
    joined_df = salted_left_df.join(salted_right_df, [*on, "_salt"], how)
    return (
        joined_df.withColumnRenamed("_salt", slice_column)
        if slice_column
        else joined_df.drop("_salt")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *key_cols: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a materialized lookup table of scalar columns.

    Scans the lookup table first to estimate its size. Uses a broadcast join if it is small, and otherwise a
    shuffle join that salts the heavy keys of ``df``.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_LOOKUP_BYTES_OPTION, str(DEFAULT_MAX_LOOKUP_BYTES))
    )
    byte_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    )
    size_bytes = (
        lookup_df.select(
            F.sum(sum(byte_lengths, F.lit(32 + 8 * len(lookup_df.columns))))
        ).first()[0]
        or 0
    )
    return (
        df.join(F.broadcast(lookup_df), list(key_cols), how)
        if size_bytes <= max_bytes
        else salted_join(df, lookup_df, key_cols, how)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks."""
    chunk_size = min_heavy_rows(df.sparkSession)
    count = F.col(count_col)
    chunk_start = F.col("_first")
    return (
        df.filter(count > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size))))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + (chunk_size - 1), count))
            ),
        )
        .drop(count_col, "_first", "_copy")
    )


def _with_salt(
    df: DataFrame, on: Sequence[str], split: HeavyKeys, copied: HeavyKeys
) -> DataFrame:
    # The salt depends on a row's values and input partition, never on row order, so a retried task assigns
    # each row to the same bucket. Including the partition id spreads duplicate rows across buckets.
    salt = F.lit(0)
    if split:
        hash_bucket = F.pmod(
            F.hash(F.spark_partition_id(), *df.columns), _salt_bucket_count(split, on)
        )
        salt = F.when(is_heavy(split, *on), hash_bucket).otherwise(0)
    salted_df = df.withColumn("_salt", salt)
    if not copied:
        return salted_df
    all_buckets = F.when(
        is_heavy(copied, *on), F.sequence(F.lit(0), _salt_bucket_count(copied, on) - 1)
    )
    return salted_df.withColumn(
        "_salt", F.explode(all_buckets.otherwise(F.array("_salt")))
    )


def _salt_bucket_count(heavy_keys: HeavyKeys, on: Sequence[str]) -> Column:
    entries = ", ".join(
        f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in heavy_keys.items()
    )
    return F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*on))
