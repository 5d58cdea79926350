"""Jobs that build the model datasets: the training set, scoring set and outcome labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from forecourt.config import DEFAULTS, ONE_DAY, Settings
from forecourt.operators.facts import filter_date_range
from forecourt.operators.identity import report_malformed_keys
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, resolve_output_folder
from forecourt.sources import SCHEMAS, Source, export


@dataclass(frozen=True)
class ModelDataset:
    """Defines the build logic and dependencies of a stored dataset."""

    name: str
    target: str
    tables: tuple[str, ...]
    sections: tuple[str, ...]
    rows: Callable[[Programme], DataFrame]
    checked_keys: Callable[[Programme], dict[str, DataFrame]]

    def parameters(self, programme: Programme) -> dict[str, Any]:
        """Return the source location and settings that determine this dataset's contents."""
        return {
            "source": programme.sources.location,
            **programme.settings.describe(*self.sections),
        }

    def checked_rows(
        self, programme: Programme, strict: bool = False
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Validate schemas and keys, then return the dataset and the metadata to store with it."""
        programme.sources.check(*self.tables)
        keys_by_table = self.checked_keys(programme)
        malformed_keys, df = run_in_parallel(
            programme.spark,
            [
                lambda: report_malformed_keys(keys_by_table, strict),
                lambda: self.rows(programme),
            ],
        )
        feature_cols = [
            name for name in df.columns if name in programme.settings.features
        ]
        return df, {
            "parameters": self.parameters(programme),
            "features": feature_cols,
            "malformed_keys": malformed_keys,
        }

    def deliver(
        self, programme: Programme, output: str | None, table: str | None, strict: bool
    ) -> DataFrame:
        """Export the dataset to a folder and, optionally, a table. Neither is modified if validation fails."""
        df, metadata = self.checked_rows(programme, strict)
        return export(
            df,
            resolve_output_folder(programme.spark, output, self.name),
            table,
            **metadata,
        )


def _get_suspect_keys(
    programme: Programme, start: date, end: date, activity_end: date
) -> dict[str, DataFrame]:
    return {
        "purchases": programme.buyer_keys(start, end).suspects,
        "app_activity": filter_date_range(
            programme.suspects("app_activity"), "activity_at", end=activity_end
        ),
        "points_ledger": filter_date_range(
            programme.suspects("points_ledger"), "entry_date", end=end
        ),
    }


def _training_suspect_keys(programme: Programme) -> dict[str, DataFrame]:
    period = programme.settings.training
    return _get_suspect_keys(
        programme, period.history_from, period.cutoff, period.cutoff
    )


def _scoring_suspect_keys(programme: Programme) -> dict[str, DataFrame]:
    period = programme.settings.scoring
    return _get_suspect_keys(
        programme, period.window_start, period.as_of, period.as_of + ONE_DAY
    )


def _outcome_suspect_keys(programme: Programme) -> dict[str, DataFrame]:
    return {"app_activity": programme.suspects("app_activity")}


TRAINING = ModelDataset(
    name="training_set",
    target="label",
    tables=tuple(SCHEMAS),
    sections=("codes", "rules", "training"),
    rows=Programme.training_set,
    checked_keys=_training_suspect_keys,
)
SCORING = ModelDataset(
    name="scoring_set",
    target="label",
    tables=tuple(SCHEMAS),
    sections=("codes", "rules", "scoring"),
    rows=Programme.scoring_set,
    checked_keys=_scoring_suspect_keys,
)
OUTCOMES = ModelDataset(
    name="outcome_labels",
    target="outcome",
    tables=("app_activity",),
    sections=("codes", "outcome"),
    rows=Programme.outcome_labels,
    checked_keys=_outcome_suspect_keys,
)


def training_set(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and write the training set: each user's label, anchor date and features from before that date.

    Users who activated before the cutoff have label 1 and are anchored at their activation date; all others have
    label 0 and are anchored at the cutoff. Users with too few distinct transactions are excluded.

    The result overwrites ``output``, a plain Parquet folder, and is read back from there. Pass ``table`` to also
    register it in the catalog. Malformed user keys are logged, or fail the run if ``strict`` is set. Key validation
    covers only the rows that the dataset reads, so it skips undated, later and out-of-scope rows.
    """
    return TRAINING.deliver(Programme(spark, source, settings), output, table, strict)


def scoring_set(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and write the scoring set: the training features at a single as-of date, for new users yet to activate.

    Registrations and purchases count from the start of the lookback window. An app transaction on the as-of date
    excludes the user, while other facts from that date are ignored. See ``training_set`` for the options.
    """
    return SCORING.deliver(Programme(spark, source, settings), output, table, strict)


def outcome_labels(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and write labels for users whose first ever app transaction falls in the outcome period.

    These are the ground truth for the scores. Only positives are included, whether or not they were scored.
    Takes the same options as ``training_set``, but validates the key of every row regardless of its date.
    """
    return OUTCOMES.deliver(Programme(spark, source, settings), output, table, strict)


def labelled_scoring_set(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the scoring set with observed outcomes, for use as an out-of-time test set for any model."""
    programme = Programme(spark, source, settings)
    return programme.with_outcome(programme.scoring_set()).select(
        "user_id", "outcome", *settings.features
    )


def assemble_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training set's columns for every training user, including those with too few purchases."""
    programme = Programme(spark, source, settings)
    return programme.features(programme.training_cohort())


def equal_lookback_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training set with purchases limited to the scoring lookback before each user's anchor date.

    The standard training set covers much longer histories than the scoring set, so its counts and spend are on
    a different scale. This variant aggregates purchases over the same window length as the scoring set.
    """
    programme = Programme(spark, source, settings)
    return programme.dataset(
        programme.training_cohort().with_lookback(settings.scoring.lookback_months)
    )
