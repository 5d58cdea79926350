"""Publishes the three model datasets as one release."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.operators.facts import union_by_name
from forecourt.plans.datasets import OUTCOMES, SCORING, TRAINING, ModelDataset
from forecourt.plans.shared import SharedProgramme
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, resolve_output_folder
from forecourt.sources import Source, StoredTable

RELEASE_DATASETS = (TRAINING, SCORING, OUTCOMES)


def publish_model_datasets(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    strict: bool = False,
    rebuild: bool = False,
) -> DataFrame:
    """Write the training set, scoring set and outcome labels as one release, and return its manifest.

    The manifest is written last and pins the version of each dataset, so ``read_release`` never mixes two
    runs. A rerun skips datasets already written with the same parameters and source files, unless ``rebuild``
    is set. Sources without a file fingerprint, such as DataFrames, are always reprocessed.
    """
    settings.require_outcome_after_scoring()
    programme = Programme(spark, source, settings)
    programme.sources.check()
    folder = resolve_output_folder(spark, output, "release")
    fingerprints = {
        dataset: programme.sources.fingerprint(*dataset.tables)
        for dataset in RELEASE_DATASETS
    }

    def needs_build(dataset: ModelDataset) -> bool:
        metadata = StoredTable(spark, f"{folder}/{dataset.name}").notes
        files_unchanged = (
            fingerprints[dataset] is not None
            and metadata.get("files") == fingerprints[dataset]
        )
        is_up_to_date = files_unchanged and metadata[
            "parameters"
        ] == dataset.parameters(programme)
        return (
            rebuild
            or not is_up_to_date
            or (strict and any(metadata["malformed_keys"].values()))
        )

    pending_datasets = [dataset for dataset in RELEASE_DATASETS if needs_build(dataset)]
    builder = (
        SharedProgramme(programme)
        if TRAINING in pending_datasets and SCORING in pending_datasets
        else programme
    )

    def ensure_stored(dataset: ModelDataset) -> StoredTable:
        stored_table = StoredTable(spark, f"{folder}/{dataset.name}")
        if dataset in pending_datasets:
            df, metadata = dataset.checked_rows(builder, strict)
            stored_table.replace(df, files=fingerprints[dataset], **metadata)
        return stored_table

    tables = run_in_parallel(
        spark, [partial(ensure_stored, dataset) for dataset in RELEASE_DATASETS]
    )
    manifest = StoredTable(spark, f"{folder}/manifest")
    manifest.replace(
        union_by_name(*map(_build_manifest_row, RELEASE_DATASETS, tables)),
        versions={
            dataset.name: table.version
            for dataset, table in zip(RELEASE_DATASETS, tables)
        },
        parameters={
            dataset.name: dataset.parameters(programme) for dataset in RELEASE_DATASETS
        },
    )
    return manifest.read()


def read_release(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the datasets of the latest complete release in ``folder``, keyed by name."""
    versions = StoredTable(spark, f"{folder}/manifest").require()["notes"]["versions"]
    return {
        name: StoredTable(spark, f"{folder}/{name}", version=version).read()
        for name, version in versions.items()
    }


def _build_manifest_row(dataset: ModelDataset, table: StoredTable) -> DataFrame:
    df = table.read()
    return df.select(
        F.lit(dataset.name).alias("dataset"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count_if(F.col(dataset.target) == 1).alias("positives"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
    )
