"""Computes shared intermediate results once for runs that build the model datasets together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import to_calendar_date
from forecourt.operators.cohorts import ANCHOR, Cohort
from forecourt.operators.facts import filter_date_range, union_by_name
from forecourt.operators.features import eligible_users
from forecourt.operators.identity import KeyProfile
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize_as_table


class SharedProgramme(Programme):
    """A ``Programme`` for building the three model datasets together. Other cohorts and dates are not supported.

    The constructor eagerly runs the shared jobs: it finds first app transactions and malformed keys, and computes
    features for training and scoring users as one cohort. Each dataset then reads from those intermediate tables.
    """

    def __init__(self, programme: Programme) -> None:
        super().__init__(programme.spark, {}, programme.settings)
        self.sources = programme.sources
        training = self.settings.training
        scoring = self.settings.scoring

        ledger_keys_df = programme.suspects("points_ledger").select(
            "user_key", "user_id", "entry_date"
        )
        activity_df, malformed_ledger_df, training_profile, scoring_profile = (
            run_in_parallel(
                self.spark,
                [
                    lambda: materialize_as_table(
                        _first_transactions(self.keyed("app_activity"))
                    ),
                    lambda: materialize_as_table(
                        ledger_keys_df.filter(
                            "user_key IS NOT NULL AND user_id IS NULL"
                        )
                    ),
                    lambda: self.buyer_keys(training.history_from, training.cutoff),
                    lambda: self.buyer_keys(scoring.window_start, scoring.as_of),
                ],
            )
        )
        self.activity = activity_df.filter(
            "activity_at IS NOT NULL AND user_id IS NOT NULL"
        )
        self._suspects = {
            "app_activity": activity_df,
            "points_ledger": malformed_ledger_df,
        }

        self._joint_buyers: DataFrame | None = None
        self._joint_rows: DataFrame | None = None
        # Features are keyed by user and anchor date. That key can appear in both cohorts, with different purchase
        # windows, only if these two dates are equal. In that case, compute each cohort's features separately.
        if training.cutoff != scoring.as_of:
            self._build_jointly(training_profile, scoring_profile)

    def suspects(self, table: str) -> DataFrame:
        """Return materialized rows that include all of the table's malformed keys."""
        return self._suspects[table]

    def purchase_features(self, cohort: Cohort) -> DataFrame:
        """Return purchase features. Once materialized, the result covers the eligible members of both cohorts."""
        return (
            super().purchase_features(cohort)
            if self._joint_buyers is None
            else self._joint_buyers
        )

    def dataset(self, cohort: Cohort) -> DataFrame:
        """Return the rows of the training or scoring cohort, identified by its last anchor date."""
        if self._joint_rows is None:
            return super().dataset(cohort)
        return self._joint_rows.filter(F.col("last_t0") == cohort.last_t0).drop(
            "last_t0"
        )

    def _build_jointly(
        self, training_profile: KeyProfile, scoring_profile: KeyProfile
    ) -> None:
        # Materialize one cohort first so that no task has to hold both cohorts' joins in memory.
        training = self.training_cohort()
        scoring = self.scoring_cohort().materialized()
        joint_cohort = _JointCohort(
            union_by_name(
                *(
                    cohort.members.withColumn("last_t0", F.lit(cohort.last_t0))
                    for cohort in (training, scoring)
                )
            ),
            last_t0=max(training.last_t0, scoring.last_t0),
            purchases_from=min(training.purchases_from, scoring.purchases_from),
        ).materialized()

        # Only purchases within the two windows are needed, so reuse their existing key profiles.
        self.purchases = self.purchases.filter(
            _in_window(training) | _in_window(scoring)
        )
        self._buyer_keys.setdefault(
            (joint_cohort.purchases_from, joint_cohort.last_t0),
            KeyProfile(
                training_profile.suspects.union(scoring_profile.suspects),
                training_profile.heavy | scoring_profile.heavy,
            ),
        )
        buyers_df = eligible_users(
            self.purchase_features(joint_cohort), self.settings.rules
        )
        feature_cols = [
            name for name in self.settings.features if name in buyers_df.columns
        ]
        self._joint_buyers = materialize_as_table(
            buyers_df.select(*ANCHOR, *feature_cols)
        )

        # Filter out members with too few purchases before joining the other facts. The merge hint stops Spark from
        # broadcasting millions of buyers, as it underestimates the size of two columns read from compressed files.
        eligible_cohort = Cohort(
            joint_cohort.members.join(
                self._joint_buyers.hint("merge"), ANCHOR, "left_semi"
            ),
            joint_cohort.last_t0,
        )

        def clamp_dates_to_cutoff(facts_df: DataFrame, date_col: str) -> DataFrame:
            # Facts on or after the cutoff count for all scoring users and no training users, so aggregate them as one day.
            return filter_date_range(
                facts_df, date_col, end=joint_cohort.last_t0
            ).withColumn(date_col, F.least(date_col, F.lit(training.last_t0)))

        self.ledger = clamp_dates_to_cutoff(self.ledger, "entry_date")
        self.emails = clamp_dates_to_cutoff(self.emails, "event_on")
        self.views = clamp_dates_to_cutoff(self.views, "event_date")
        self._joint_rows = materialize_as_table(
            super().dataset(eligible_cohort, "last_t0")
        )


class _JointCohort(Cohort):
    """The union of the training and scoring cohorts. A user in both cohorts appears twice."""

    has_several_anchors = True


def _in_window(cohort: Cohort) -> Column:
    return (F.col("tx_date") >= cohort.purchases_from) & (
        F.col("tx_date") < cohort.last_t0
    )


def _first_transactions(activity_df: DataFrame) -> DataFrame:
    """Return each user's first app transaction. Rows with a null user id are counted in ``rows``, per key and day."""
    is_unresolved = F.col("user_id").isNull()
    unresolved_key = F.when(is_unresolved, F.col("user_key"))
    unresolved_date = F.when(is_unresolved, to_calendar_date("activity_at"))
    return (
        activity_df.groupBy(
            "user_id", unresolved_key.alias("user_key"), unresolved_date.alias("day")
        )
        .agg(F.min("activity_at").alias("activity_at"), F.count("*").alias("rows"))
        .drop("day")
    )
