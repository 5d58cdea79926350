"""Data access for loyalty programme jobs: source tables read with a single ``Settings`` configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.config import DEFAULTS, Settings, SourceNames
from forecourt.operators import cohorts, engagement, facts, identity
from forecourt.operators.cohorts import ANCHOR, Cohort
from forecourt.operators.features import (
    assemble_features,
    eligible_users,
    zero_filled_features,
)
from forecourt.operators.purchases import purchase_features
from forecourt.runtime import run_in_parallel
from forecourt.sources import DATE_COLUMNS, Source, Sources


class Programme:
    """Facts, cohorts and features for one run. Source tables are loaded lazily."""

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.sources = Sources(spark, source, settings.names)
        self._buyer_keys: dict[tuple[date | None, date], identity.KeyProfile] = {}

    def streaming(self, *tables: str, files_per_batch: int | None = None) -> Programme:
        """Return a programme that reads the given tables as streams."""
        return self.over(
            {table: self.sources.stream(table, files_per_batch) for table in tables}
        )

    def over(self, tables: Mapping[str, DataFrame]) -> Programme:
        """Return a programme with the same settings over DataFrames that already match the declared schemas."""
        return Programme(
            self.spark, tables, replace(self.settings, names=SourceNames())
        )

    def keyed(self, table: str) -> DataFrame:
        """Read a table with prefixed keys and add a nullable ``user_id``. Out-of-scope purchases are dropped."""
        transform = (
            facts.scoped_purchases if table == "purchases" else identity.with_user_id
        )
        return transform(self.sources[table], self.settings.codes)

    def buyer_keys(self, start: date | None, end: date) -> identity.KeyProfile:
        """Return the key profile of in-scope purchases in a date range, cached for the run."""
        if (start, end) not in self._buyer_keys:
            purchases_df = facts.filter_date_range(
                self.keyed("purchases"), "tx_date", start, end
            )
            self._buyer_keys[start, end] = identity.profile_keys(purchases_df)
        return self._buyer_keys[start, end]

    def suspects(self, table: str) -> DataFrame:
        """Return the rows of a table to check for malformed keys."""
        return self.keyed(table)

    def attributed(self, table: str) -> DataFrame:
        """Filter ``keyed`` to rows with a user id and a date. Other rows are not attributed to any user."""
        return self.keyed(table).filter(
            f"{DATE_COLUMNS[table]} IS NOT NULL AND user_id IS NOT NULL"
        )

    @property
    def users(self) -> DataFrame:
        """Registered users."""
        return self.sources["users"]

    @cached_property
    def purchases(self) -> DataFrame:
        """In-scope purchases that have a user id and a date."""
        return self.attributed("purchases")

    @cached_property
    def activity(self) -> DataFrame:
        """App transactions that have a user id and a timestamp."""
        return self.attributed("app_activity")

    @cached_property
    def ledger(self) -> DataFrame:
        """Points ledger entries that have a user id and a date."""
        return self.attributed("points_ledger")

    @cached_property
    def sends(self) -> DataFrame:
        """Email send events with lower-cased contact keys."""
        return facts.normalize_email_log(
            self.sources["email_sends"], self.settings.codes.sent_type, "sent"
        )

    @cached_property
    def opens(self) -> DataFrame:
        """Email open events with lower-cased contact keys."""
        return facts.normalize_email_log(
            self.sources["email_opens"], self.settings.codes.open_type, "open"
        )

    @cached_property
    def emails(self) -> DataFrame:
        """The union of email send and open events."""
        return facts.email_events(
            self.sources["email_sends"],
            self.sources["email_opens"],
            self.settings.codes,
        )

    @cached_property
    def views(self) -> DataFrame:
        """Offer view events keyed by device."""
        return facts.filter_offer_views(self.sources["app_events"], self.settings.codes)

    @cached_property
    def contact_links(self) -> DataFrame:
        """Links from lower-cased contact keys to users."""
        return identity.contact_links(self.sources["contacts"])

    @cached_property
    def device_links(self) -> DataFrame:
        """Links from devices to users."""
        return identity.device_links(self.sources["devices"])

    def activations(self, before: date | None = None) -> DataFrame:
        """Return each user's activation date, optionally limited to dates earlier than ``before``."""
        return cohorts.first_activation(self.activity, before)

    def training_cohort(self) -> Cohort:
        """Build the labelled cohort for model training."""
        return cohorts.training_cohort(
            self.users, self.activity, self.settings.training
        )

    def scoring_cohort(
        self, as_of_dates: Sequence[date] | None = None, recent_only: bool = True
    ) -> Cohort:
        """Build the scoring cohort for each given as-of date, defaulting to the configured date."""
        period = self.settings.scoring
        dates = as_of_dates or [period.as_of]
        return cohorts.scoring_cohort(
            self.users, self.activity, dates, period.lookback_months, recent_only
        )

    def purchase_features(self, cohort: Cohort) -> DataFrame:
        """Compute purchase features for each ``(user_id, t0)`` with purchase history."""
        skewed_buyers = self.buyer_keys(cohort.purchases_from, cohort.last_t0).heavy
        return purchase_features(
            self.purchases, replace(cohort, heavy_buyers=skewed_buyers), self.settings
        )

    def features(self, cohort: Cohort, *member_columns: str) -> DataFrame:
        """Return ``user_id``, ``label``, ``t0``, ``member_columns`` and all features for each cohort member."""
        self.sources.check()
        cohort = cohort.materialized()
        feature_dfs = run_in_parallel(
            self.spark,
            [
                lambda: self.purchase_features(cohort),
                lambda: engagement.points_balance(self.ledger, cohort),
                lambda: engagement.email_engagement(
                    self.emails, self.contact_links, cohort
                ),
                lambda: engagement.app_view_counts(
                    self.views, self.device_links, cohort, self.settings.codes
                ),
            ],
        )
        columns = ["user_id", "label", "t0", *member_columns, *self.settings.features]
        return assemble_features(
            cohort.members, feature_dfs, columns, zero_filled_features(self.settings)
        )

    def dataset(self, cohort: Cohort, *member_columns: str) -> DataFrame:
        """Filter ``features`` to users who meet the model's minimum transaction count."""
        return eligible_users(
            self.features(cohort, *member_columns), self.settings.rules
        )

    def training_set(self) -> DataFrame:
        """Build the training dataset without materializing the result."""
        self.sources.check()
        return self.dataset(self.training_cohort())

    def scoring_set(self) -> DataFrame:
        """Build the scoring dataset without materializing the result."""
        self.sources.check()
        return self.dataset(self.scoring_cohort()).drop("t0")

    def outcome_labels(self) -> DataFrame:
        """Return ground-truth labels for users who activated in the outcome period."""
        return cohorts.outcome_labels(self.activity, self.settings.outcome)

    def with_outcome(self, users: DataFrame) -> DataFrame:
        """Add ``outcome``: 1 for users who activated in the outcome period, else 0."""
        self.settings.require_outcome_after_scoring()
        return users.join(self.outcome_labels(), "user_id", "left").fillna(
            {"outcome": 0}
        )

    def eligible_buyers(self, cohort: Cohort, columns: Sequence[Column]) -> DataFrame:
        """Return the users in ``dataset`` with labels and purchase feature ``columns``, reading only three tables."""
        cohort = cohort.materialized()
        eligible_df = eligible_users(
            self.purchase_features(cohort), self.settings.rules
        )
        return eligible_df.join(cohort.members, ANCHOR).select(
            "user_id", "label", *columns
        )
