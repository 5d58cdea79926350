"""Persisted scoring sets: historical snapshot backfill and incremental refresh."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, ONE_DAY, Settings, month_ends
from forecourt.operators.cohorts import select_registrations
from forecourt.operators.features import compare_datasets
from forecourt.programme import Programme
from forecourt.runtime import materialize, resolve_output_folder
from forecourt.sources import Source, StoredTable


def scoring_snapshot_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    as_of_dates: Sequence[date] | None = None,
    rebuild: bool = False,
    dates_per_pass: int = 12,
) -> DataFrame:
    """Backfill a feature table with one scoring snapshot per as-of date, defaulting to twelve month ends.

    The table is partitioned by ``as_of``. Partitions built from the same source files are skipped unless ``rebuild``
    is set. Those built from different or unknown files are overwritten, and unrequested dates are never modified.
    Up to ``dates_per_pass`` dates share one source scan and are committed together, so an interrupted run loses
    at most one pass. Returns the rows for the requested dates.
    """
    requested_dates = sorted(
        set(
            month_ends(settings.scoring.as_of, 12)
            if as_of_dates is None
            else as_of_dates
        )
    )
    programme = Programme(spark, source, settings)
    table = StoredTable(
        spark, resolve_output_folder(spark, output, "snapshots"), partition_by="as_of"
    )
    parameters = {
        **settings.describe("codes", "rules"),
        "lookback_months": settings.scoring.lookback_months,
    }

    fingerprint, fingerprints_by_date = (
        programme.sources.fingerprint(),
        table.notes.get("files", {}),
    )
    pending_dates = [
        day
        for day in requested_dates
        if rebuild
        or fingerprint is None
        or fingerprints_by_date.get(str(day)) != fingerprint
    ]
    retained_partitions = set(table.layout) - {str(day) for day in pending_dates}
    if retained_partitions and table.notes["parameters"] != parameters:
        raise ValueError(
            "the table holds dates built with other settings; rebuild them all or use a new folder"
        )
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        scoring_df = programme.dataset(programme.scoring_cohort(batch_dates))
        snapshots = scoring_df.select(
            F.col("t0").alias("as_of"), "user_id", *settings.features
        )
        fingerprints_by_date |= {str(day): fingerprint for day in batch_dates}
        table.replace_partitions(
            table.clustered(snapshots),
            batch_dates,
            parameters=parameters,
            files=fingerprints_by_date,
        )
    return table.read(requested_dates)


def scoring_set_refresh(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    start_days_back: int = 7,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh a stored scoring set to the current as-of date and return a per-user change report.

    Inserts, updates and deletes are applied atomically to ``<output>/scoring_set``, so an interrupted refresh
    leaves the previous version readable. If the table does not exist, it is initialized with the scoring set from
    ``start_days_back`` days earlier. The report is written to ``<output>/changes``. Rerunning on the same source
    files is a no-op that returns the same report. If the files have changed or are unknown, or ``rebuild`` is set,
    the same date is refreshed again to pick up late-arriving rows.
    """
    programme = Programme(spark, source, settings)
    folder = resolve_output_folder(spark, output, "refresh")
    table = StoredTable(spark, f"{folder}/scoring_set")
    report = StoredTable(spark, f"{folder}/changes")
    as_of = settings.scoring.as_of
    fingerprint = programme.sources.fingerprint()
    parameters = {
        "files": fingerprint,
        **settings.describe("codes", "rules", "scoring"),
    }

    if (
        fingerprint is not None
        and not rebuild
        and table.notes.get("parameters") == parameters
    ):
        return StoredTable(
            spark, report.folder.location, version=table.notes["report"]
        ).read()
    if not table.exists:
        initial_as_of = as_of - timedelta(days=start_days_back)
        snapshots = materialize(
            programme.dataset(programme.scoring_cohort([initial_as_of, as_of]))
        )
        table.upsert(
            snapshots.filter(F.col("t0") == initial_as_of).drop("t0"),
            ["user_id"],
            as_of=initial_as_of,
        )
        current_df = snapshots.filter(F.col("t0") == as_of)
    elif date.fromisoformat(table.notes["as_of"]) > as_of:
        raise ValueError(
            f"the stored scoring set is already as of {table.notes['as_of']}"
        )
    else:
        current_df = programme.scoring_set()

    changes = materialize(_get_change_actions(table.read(), current_df, settings))
    report.replace(
        _with_change_reasons(changes, programme),
        previous_as_of=table.notes["as_of"],
        as_of=as_of,
    )
    upsert_df = changes.filter("action != 'keep'").selectExpr(
        "user_id", "0 AS label", "new.*"
    )
    is_deleted = F.col("tx_count").isNull()
    table.upsert(
        upsert_df,
        ["user_id"],
        deleted=is_deleted,
        as_of=as_of,
        parameters=parameters,
        report=report.version,
    )
    return report.read()


def _get_change_actions(
    stored_df: DataFrame, current_df: DataFrame, settings: Settings
) -> DataFrame:
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.size("changed") > 0, "update")
        .otherwise("keep")
    )
    return compare_datasets(stored_df, current_df, settings.features).withColumn(
        "action", action
    )


def _with_change_reasons(changes: DataFrame, programme: Programme) -> DataFrame:
    period = programme.settings.scoring
    reason = (
        F.when(F.col("activated_on").isNotNull(), "activated")
        .when(F.col("registered_on") < period.window_start, "aged_out")
        .otherwise("too_few_purchases")
    )
    return (
        changes.join(
            programme.activations(before=period.as_of + ONE_DAY), "user_id", "left"
        )
        .join(select_registrations(programme.users), "user_id", "left")
        .select(
            "user_id",
            "action",
            F.when(F.col("action") == "delete", reason).alias("delete_reason"),
            F.col("old.tx_count").alias("old_tx_count"),
            F.col("new.tx_count").alias("new_tx_count"),
        )
    )
