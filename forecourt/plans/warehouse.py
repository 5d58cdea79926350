"""Build the model datasets from warehouse tables and export them for downstream tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.operators.facts import union_by_name
from forecourt.plans.release import RELEASE_DATASETS
from forecourt.plans.shared import SharedProgramme
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, resolve_output_folder
from forecourt.sources import Source
from forecourt.sources.exports import require_replaceable


def deliver_model_tables(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    database: str,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the training set, scoring set and outcome labels as catalog tables and plain Parquet folders.

    The ``names`` section of the settings maps source table and column names. All sources and destinations are
    validated before anything is written. Each dataset then overwrites its previous export in
    ``<output>/<dataset>`` and ``<database>.<dataset>``, even if it is empty. Returns the union of the three tables,
    with a ``dataset`` column and nulls for missing columns.
    """
    programme = Programme(spark, source, settings)
    folder = resolve_output_folder(spark, output, "model_tables")
    tables = {dataset: f"{database}.{dataset.name}" for dataset in RELEASE_DATASETS}
    programme.sources.check()
    if not spark.catalog.databaseExists(database):
        raise ValueError(f"there is no database {database}")
    for table in tables.values():
        require_replaceable(spark, table)

    shared_programme = SharedProgramme(programme)
    export_tasks = [
        partial(
            dataset.deliver,
            shared_programme,
            f"{folder}/{dataset.name}",
            tables[dataset],
            strict,
        )
        for dataset in RELEASE_DATASETS
    ]
    run_in_parallel(spark, export_tasks)
    return union_by_name(
        *(
            spark.table(tables[dataset]).select(
                F.lit(dataset.name).alias("dataset"), "*"
            )
            for dataset in RELEASE_DATASETS
        )
    )
