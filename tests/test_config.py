"""Tests for settings and their date helpers."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.config import DEFAULTS, ONE_DAY, Settings, month_ends, shift_months

DAYS = st.dates(date(1990, 1, 1), date(2090, 1, 1))


def test_model_has_22_features_without_label_leakage():
    assert len(set(DEFAULTS.features)) == 22
    assert not {"user_id", "label", "t0"} & set(DEFAULTS.features)


def test_example_settings_match_defaults():
    example = Settings.from_toml(
        (Path(__file__).parents[1] / "settings.example.toml").read_text()
    )
    sections = ("codes", "rules", "training", "scoring", "outcome")
    assert example.describe(*sections) == DEFAULTS.describe(*sections)


def test_toml_overrides_only_specified_keys():
    loaded = Settings.from_toml(
        '[scoring]\nas_of = 2025-06-30\n[codes]\nchannels = ["TILL"]'
    )
    assert loaded.scoring.window_start == date(2025, 2, 28)
    assert list(loaded.codes.channels) == ["TILL"]
    assert loaded.training == DEFAULTS.training


@pytest.mark.parametrize(
    "change",
    [
        {"scorring": {}},
        {"scoring": {"asof": date(2025, 1, 1)}},
        {"scoring": {"as_of": "2025-01-01"}},
        {"scoring": {"lookback_months": 0}},
        {"training": {"cutoff": date(2023, 1, 1)}},
        {"outcome": {"last_day": date(2025, 9, 1)}},
        {"rules": {"weekend_days": [0]}},
        {"codes": {"channels": "TILL"}},
        {"codes": {"view_topics": {"hot deals": "deal"}}},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        DEFAULTS.changed(**change)


@settings(database=None)
@given(DAYS, st.integers(-30, 30))
def test_shift_months_preserves_day_or_clamps_to_month_end(day, months):
    shifted = shift_months(day, months)
    assert (shifted.year - day.year) * 12 + shifted.month - day.month == months
    assert shifted.day == day.day or (
        shifted.day < day.day and (shifted + ONE_DAY).day == 1
    )


@settings(database=None)
@given(DAYS, st.integers(1, 14))
def test_month_ends_returns_most_recent_on_or_before_date(day, count):
    ends = month_ends(day, count)
    assert ends == sorted(set(ends)) and len(ends) == count
    assert all((end + ONE_DAY).day == 1 for end in ends)
    assert ends[-1] <= day < shift_months(ends[-1] + ONE_DAY, 1) - ONE_DAY
