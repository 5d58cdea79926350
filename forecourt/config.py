"""Job configuration: dates, code lists and feature rules, grouped in a single ``Settings`` object."""

from __future__ import annotations

import calendar
import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date, timedelta
from typing import Any

ONE_DAY = timedelta(days=1)


def shift_months(day: date, months: int) -> date:
    """Shift a date by calendar months, clamping to the last day if the target month is too short."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_ends(end_date: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``end_date``, oldest first."""
    next_month = (end_date + ONE_DAY).replace(day=1)
    return [
        shift_months(next_month, -offset) - ONE_DAY for offset in reversed(range(count))
    ]


def _get_config_type(value: object) -> type:
    return list if isinstance(value, tuple) else type(value)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class SourceCodes:
    """Code values used by the source systems. Matching is exact, including case and whitespace."""

    # A user key consists of an unvalidated prefix followed by the digits of the user id.
    key_prefix_length: int = 9
    key_id_length: int = 30

    # A purchase is in scope when its merchant, channel and account type are all listed.
    fuel_merchants: Sequence[str] = ("FUEL",)
    store_merchants: Sequence[str] = ("SHOP_A", "SHOP_B")
    channels: Sequence[str] = ("APP", "TILL", "POS")
    account_types: Sequence[str] = ("PERSON",)
    app_channel: str = "APP"

    # Maps each payment group to its point-of-sale payment methods.
    payment_groups: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "CREDIT": ("CREDIT CARD", "CREDIT POS"),
            "DEBIT": ("DEBIT CARD", "DEBIT POS"),
            "CASH": ("CASH", "COINS"),
            "APP": ("APP", "APP WALLET"),
        }
    )

    # Event types used to filter the email send and open logs.
    sent_type: str = "Sent"
    open_type: str = "Open"

    # Regex matching the event names of offer views, and the substring that identifies each topic.
    view_pattern: str = "view.(promo|coupon|cata)"
    view_topics: Mapping[str, str] = field(
        default_factory=lambda: {"catalog": "cata", "promo": "promo", "coupon": "coup"}
    )

    def __post_init__(self) -> None:
        for topic in self.view_topics:
            _require(
                topic.isascii() and topic.isidentifier(),
                f"topic {topic!r} cannot be part of a column name",
            )


@dataclass(frozen=True)
class FeatureRules:
    """Purchase feature parameters and the minimum transaction count for inclusion in a model dataset."""

    trailing_months: Sequence[int] = (1, 3, 6)
    weekend_days: Sequence[int] = (6, 7)
    peak_hours: Sequence[int] = (7, 8, 9, 18, 19, 20)
    min_transactions: int = 2

    def __post_init__(self) -> None:
        _require(
            all(months > 0 for months in self.trailing_months),
            "trailing_months must be positive",
        )
        _require(
            all(1 <= day <= 7 for day in self.weekend_days),
            "weekend_days run from 1 (Monday) to 7",
        )
        _require(
            all(0 <= hour <= 23 for hour in self.peak_hours),
            "peak_hours run from 0 to 23",
        )
        _require(self.min_transactions >= 1, "min_transactions must be at least 1")


@dataclass(frozen=True)
class TrainingPeriod:
    """Training cohort dates. The registration range and ``history_from`` are inclusive; ``cutoff`` is exclusive."""

    cutoff: date = date(2025, 6, 1)
    history_from: date = date(2024, 1, 1)
    registered_from: date = date(2024, 1, 1)
    registered_to: date = date(2025, 3, 1)

    def __post_init__(self) -> None:
        _require(
            self.history_from < self.cutoff, "history_from must come before the cutoff"
        )
        _require(
            self.registered_from <= self.registered_to,
            "the registration range is empty",
        )


@dataclass(frozen=True)
class ScoringPeriod:
    """Scoring cohort dates. Covers users registered in the ``lookback_months`` up to and including ``as_of``."""

    as_of: date = date(2025, 9, 30)
    lookback_months: int = 4

    def __post_init__(self) -> None:
        _require(self.lookback_months >= 1, "lookback_months must be at least 1")

    @property
    def window_start(self) -> date:
        """Inclusive start date of the lookback window for registrations and purchases."""
        return shift_months(self.as_of, -self.lookback_months)


@dataclass(frozen=True)
class OutcomePeriod:
    """Inclusive date range in which a user's first app transaction counts as a positive outcome."""

    first_day: date = date(2025, 10, 1)
    last_day: date = date(2025, 10, 7)

    def __post_init__(self) -> None:
        _require(self.first_day <= self.last_day, "the outcome window is empty")

    @property
    def days(self) -> int:
        """Window length in days, used as the prediction horizon by jobs with multiple anchor dates."""
        return (self.last_day - self.first_day).days + 1


@dataclass(frozen=True)
class SourceNames:
    """Table and column name overrides for sources that differ from the declared schemas.

    A table listed in either mapping may also use any integer or string type for its ids, and may omit
    ``loaded_at``. Catalog table names may be qualified with a database.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """All configuration that determines a job's output."""

    codes: SourceCodes = field(default_factory=SourceCodes)
    rules: FeatureRules = field(default_factory=FeatureRules)
    training: TrainingPeriod = field(default_factory=TrainingPeriod)
    scoring: ScoringPeriod = field(default_factory=ScoringPeriod)
    outcome: OutcomePeriod = field(default_factory=OutcomePeriod)
    names: SourceNames = field(default_factory=SourceNames)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse a TOML document with one table per section and apply it on top of the defaults."""
        return cls().changed(**tomllib.loads(text))

    def changed(self, **sections: Mapping[str, Any]) -> Settings:
        """Return a copy with the given overrides, e.g. ``settings.changed(scoring={"as_of": day})``."""
        updated = {}
        for name, overrides in sections.items():
            _require(
                name in {section.name for section in fields(self)},
                f"unknown section {name!r}",
            )
            current = asdict(getattr(self, name))
            for setting, value in overrides.items():
                _require(setting in current, f"unknown setting {name}.{setting}")
                _require(
                    _get_config_type(value) is _get_config_type(current[setting]),
                    f"{name}.{setting} must be like {current[setting]!r}",
                )
            updated[name] = replace(getattr(self, name), **overrides)
        return replace(self, **updated)

    def require_outcome_after_scoring(self) -> None:
        """Validate that the outcome window starts after the as-of date, for jobs that use both periods."""
        _require(
            self.outcome.first_day > self.scoring.as_of,
            "the outcome window must start after the as-of date",
        )

    def describe(self, *sections: str) -> dict[str, Any]:
        """Return the given sections as JSON-serializable values, for storing as output metadata."""
        return json.loads(
            json.dumps(
                {name: asdict(getattr(self, name)) for name in sections}, default=str
            )
        )

    @property
    def count_features(self) -> list[str]:
        """Column names of the distinct transaction counts."""
        trailing = [f"tx_{months}m" for months in self.rules.trailing_months]
        return ["tx_count", "tx_fuel", "tx_store", *trailing]

    @property
    def view_features(self) -> list[str]:
        """Column names of the flags indicating which topics a user has viewed."""
        return [f"saw_{topic}" for topic in self.codes.view_topics]

    @property
    def numeric_features(self) -> list[str]:
        """All feature columns except the payment group, in dataset order."""
        return [
            "points",
            *self.count_features,
            "spend",
            "spend_fuel",
            "spend_store",
            "ticket_fuel",
            "ticket_store",
            "emails_sent",
            "emails_opened",
            "mean_gap_days",
            "weekend_share",
            "peak_share",
            "cross_sell",
            *self.view_features,
        ]

    @property
    def features(self) -> list[str]:
        """All feature columns. ``t0`` would leak the label: it equals the cutoff exactly when the label is 0."""
        return ["payment_group", *self.numeric_features]


DEFAULTS = Settings()
