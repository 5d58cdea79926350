"""Scales shuffle partition counts with input size, so more data means more tasks rather than larger ones.

By default, Spark starts from a fixed number of partitions and coalesces them by compressed size. That is far too
coarse when one task joins, fans out, sorts and aggregates its rows, buffering them once for each of those steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from forecourt.runtime import stored_bytes

# Session config for the target stored input bytes per task. The default is about 200,000 purchases.
TASK_BYTES_OPTION = "spark.forecourt.taskInputBytes"
DEFAULT_TASK_BYTES = 4 << 20

# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_TASKS = 20_000


def estimate_task_count(*dfs: DataFrame, copies: int = 1) -> int | None:
    """Estimate the task count from the stored size of the source tables and the fan-out factor ``copies``.

    Returns None, leaving the choice to Spark, if one task per core is enough or the size is unknown.
    """
    spark = dfs[0].sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_OPTION, str(DEFAULT_TASK_BYTES)))
    num_tasks = min(
        MAX_TASKS, math.ceil(copies * sum(map(stored_bytes, dfs)) / bytes_per_task)
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_key(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Hash-partition by ``keys`` if ``num_partitions`` is set. Joins and aggregations on them reuse the shuffle."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
