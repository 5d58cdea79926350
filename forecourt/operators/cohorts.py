"""Cohort definitions: the users to compute features for, and their anchor dates ``t0``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.config import ONE_DAY, OutcomePeriod, TrainingPeriod, shift_months
from forecourt.functions.arithmetic import flag
from forecourt.functions.dates import to_calendar_date
from forecourt.operators.facts import filter_date_range
from forecourt.operators.skew import HeavyKeys
from forecourt.runtime import materialize_as_table

ANCHOR = ["user_id", "t0"]

# Spark chooses broadcast joins by file size. Member dates have low cardinality, so millions of rows could compress
# to below the broadcast threshold and then be decompressed in a single process.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}


@dataclass(frozen=True)
class Cohort:
    """Users with their anchor dates. A member's features may only use facts dated strictly before ``t0``.

    ``members`` has one row per ``(user_id, t0)`` with ``registered_on``, ``activated_on``, ``label`` and
    ``purchases_from``, the first day of the member's purchase lookback. The three date fields bound ``t0`` and
    ``purchases_from`` over all members, where a bound is known, so that fact scans can be pruned.
    ``heavy_buyers`` holds the skewed user keys in the purchases between those dates, if skew detection has run.
    """

    members: DataFrame
    last_t0: date
    first_t0: date | None = None
    purchases_from: date | None = None
    computed: bool = False
    heavy_buyers: HeavyKeys | None = None

    @property
    def has_several_anchors(self) -> bool:
        """Whether a user can appear with more than one anchor date."""
        return self.first_t0 not in (None, self.last_t0)

    def materialized(self) -> Cohort:
        """Return a materialized cohort. If small enough to broadcast, joins drop non-member facts before shuffling."""
        if self.computed:
            return self
        return replace(
            self,
            members=materialize_as_table(self.members, **_UNCOMPRESSED_WRITE_OPTIONS),
            computed=True,
        )

    def with_lookback(self, months: int) -> Cohort:
        """Return a copy whose purchase lookback starts ``months`` before each member's ``t0``."""
        return replace(
            self,
            members=self.members.withColumn(
                "purchases_from", F.add_months("t0", -months)
            ),
            purchases_from=self.first_t0 and shift_months(self.first_t0, -months),
        )


def first_activation(activity_df: DataFrame, before: date | None = None) -> DataFrame:
    """Return ``(user_id, activated_on)``, each user's first app transaction date, if it precedes ``before``."""
    filtered_df = filter_date_range(activity_df, "activity_at", end=before).filter(
        F.col("user_id").isNotNull()
    )
    return filtered_df.groupBy("user_id").agg(
        F.min(to_calendar_date("activity_at")).alias("activated_on")
    )


def select_registrations(
    users_df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return ``(user_id, registered_on)`` for users registered from ``first`` to ``last`` inclusive."""
    registered_df = filter_date_range(
        users_df, "registered_at", first, last and last + ONE_DAY
    )
    return registered_df.select(
        "user_id", to_calendar_date("registered_at").alias("registered_on")
    )


def training_cohort(
    users_df: DataFrame, activity_df: DataFrame, period: TrainingPeriod
) -> Cohort:
    """Build a cohort of users in the registration range, anchored at activation (label 1) or the cutoff (label 0)."""
    members_df = (
        select_registrations(users_df, period.registered_from, period.registered_to)
        .join(first_activation(activity_df, before=period.cutoff), "user_id", "left")
        .withColumns(
            {
                "t0": F.coalesce("activated_on", F.lit(period.cutoff)),
                "label": flag(F.col("activated_on").isNotNull()),
                "purchases_from": F.lit(period.history_from),
            }
        )
    )
    return Cohort(members_df, last_t0=period.cutoff, purchases_from=period.history_from)


def scoring_cohort(
    users_df: DataFrame,
    activity_df: DataFrame,
    as_of_dates: Sequence[date],
    lookback_months: int,
    recent_only: bool = True,
) -> Cohort:
    """Build a cohort of users with no app transaction on or before each as-of date, anchored at that date.

    With ``recent_only``, a user must also have registered within the lookback. All dates share a single scan of
    the tables. ``activated_on`` is populated for members who activate by the latest date.
    """
    first, last = min(as_of_dates), max(as_of_dates)
    t0 = F.col("t0")
    registered_on = F.col("registered_on")
    activated_on = F.col("activated_on")
    members_df = (
        select_registrations(
            users_df,
            shift_months(first, -lookback_months) if recent_only else None,
            last,
        )
        .join(first_activation(activity_df, before=last + ONE_DAY), "user_id", "left")
        .withColumn("t0", F.explode(F.lit(sorted(set(as_of_dates)))))
        .filter((registered_on <= t0) & (activated_on.isNull() | (activated_on > t0)))
        .withColumn("label", F.lit(0))
    )
    if recent_only:
        members_df = members_df.filter(
            registered_on >= F.add_months(t0, -lookback_months)
        )
    return Cohort(members_df, last_t0=last, first_t0=first).with_lookback(
        lookback_months
    )


def outcome_labels(activity_df: DataFrame, period: OutcomePeriod) -> DataFrame:
    """Return ``(user_id, outcome)`` with outcome 1 for users whose first ever app transaction is in the period.

    The minimum is taken over the full history before filtering; otherwise returning users would count as new.
    """
    activations_df = first_activation(activity_df, before=period.last_day + ONE_DAY)
    return activations_df.filter(F.col("activated_on") >= period.first_day).selectExpr(
        "user_id", "1 AS outcome"
    )


def with_days_to_anchor(members_df: DataFrame) -> DataFrame:
    """Add ``days_to_t0``, the days from registration to the anchor; negative if activation preceded registration."""
    return members_df.withColumn("days_to_t0", F.datediff("t0", "registered_on"))
