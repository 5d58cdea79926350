"""Tests that compare column expressions with plain Python reference results."""

import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forecourt.config import SourceCodes, shift_months
from forecourt.functions.arithmetic import rounded_ratio
from forecourt.functions.codes import is_view, payment_group_of, user_id_of
from forecourt.functions.dates import (
    hours_between,
    trailing_window_exit,
    timestamp_ntz_literal,
)
from forecourt.runtime import literal_frame
from tests.awkward import MALFORMED_KEYS
from tests.support import sorted_tuples


def apply_to_texts(spark, column_fn, texts):
    df = literal_frame(spark, [(text,) for text in texts], "text string")
    return dict(
        sorted_tuples(df.select("text", column_fn(F.col("text"), SourceCodes())))
    )


def test_parses_user_id_from_digits_after_prefix(spark):
    expected = {
        "Customer#000012345": 12345,
        "anything!7": 7,
        "😀ustomer#7": 7,
        f"Customer#{7:030d}/ignored": 7,
        f"Customer#{2**63 - 1}": 2**63 - 1,
    } | dict.fromkeys([None, *MALFORMED_KEYS])
    assert apply_to_texts(spark, user_id_of, expected) == expected


def test_is_view_requires_exactly_one_character_before_topic(spark):
    expected = dict.fromkeys(
        ["view_promo", "viewXcoupon", "a view\ncatalog", "view😀promo"], True
    )
    expected |= dict.fromkeys(
        ["viewpromo", "view__promo", "VIEW_PROMO", "view_coup", "tap_promo", ""], False
    )
    assert apply_to_texts(spark, is_view, expected) == expected


def test_unmapped_payment_methods_pass_through(spark):
    expected = {
        "COINS": "CASH",
        "APP WALLET": "APP",
        "coins": "coins",
        "CASH ": "CASH ",
        "": "",
        None: None,
    }
    assert apply_to_texts(spark, payment_group_of, expected) == expected


@pytest.mark.parametrize("places", [0, 2, 3])
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, places):
    pairs = [(n, d) for n in range(-60, 200) for d in range(90)] + [
        (10**12 - 1, 2 * 10**12),
        (1, 2000),
        (23, 40),
    ]
    df = literal_frame(spark, pairs, "n bigint, d bigint")
    for n, d, actual in sorted_tuples(
        df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), places))
    ):
        if d == 0:
            assert actual is None
        else:
            units = math.floor(Fraction(abs(n) * 10**places, d) + Fraction(1, 2))
            assert repr(actual) == repr((units if n >= 0 else -units) / 10**places)


@pytest.mark.parametrize("months", [1, 3, 6])
def test_trailing_window_first_excludes_day_on_its_exit_date(spark, months):
    days_df = literal_frame(
        spark, [(date(2023, 7, 1) + timedelta(days=n),) for n in range(800)], "day date"
    )
    for day, exit_date in sorted_tuples(
        days_df.select("day", trailing_window_exit(F.col("day"), months))
    ):
        assert (
            shift_months(exit_date - timedelta(days=1), -months)
            < day
            <= shift_months(exit_date, -months)
        )


@pytest.mark.usefixtures("other_time_zone")
def test_hours_between_uses_wall_clock_time_across_dst_transition(spark):
    start = timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30))
    end = timestamp_ntz_literal(datetime(2025, 3, 9, 4))
    assert sorted_tuples(spark.range(1).select(hours_between(start, end))) == [(1.5,)]
