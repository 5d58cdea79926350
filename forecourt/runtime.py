"""Spark session setup, checkpointing and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 10

# These options do not affect results, so jobs can also run on an externally created session.
SESSION_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One dataset generates more classes than the default codegen cache holds, and batches and folds reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams accept arbitrarily late data, so the state store must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "forecourt", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Master and resources come from ``spark-submit`` or ``options``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )
    # Spark cannot coalesce streaming state partitions, so default to one per core in local mode instead of 200.
    if is_local_mode(spark) and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="forecourt-")
        )
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared checkpoint directory."""
    return (
        str(output).rstrip("/")
        if output
        else f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it is not recomputed and survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame, **write_options: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so Spark has accurate size statistics when planning broadcast joins.

    The data is written to a new, uniquely named directory that is deleted when the application exits.
    """
    spark = frame.sparkSession
    folder = resolve_output_folder(spark, None, "table")
    frame.write.options(**write_options).parquet(folder)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(folder)


def has_small_input(frame: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the broadcast threshold, and so fits in one task."""
    input_bytes = sum(
        int(leaf.stats().sizeInBytes()) for leaf in _get_plan_leaves(frame)
    )
    return input_bytes <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def stored_bytes(frame: DataFrame) -> int:
    """Return the total bytes of a DataFrame's input tables. Inputs with unknown or estimated sizes count as 0."""
    relations = (
        leaf for leaf in _get_plan_leaves(frame) if leaf.nodeName() != "LogicalRDD"
    )
    sizes = (int(relation.stats().sizeInBytes()) for relation in relations)
    return sum(
        size for size in sizes if size < frame.sparkSession._jconf.defaultSizeInBytes()
    )


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_plan_leaves(frame: DataFrame) -> list[Any]:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
