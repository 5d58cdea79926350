"""One boundary case per audit, deterministic report and timeline, with hand-calculated expected rows."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from forecourt.cli import discover_jobs
from tests.support import format_user_key, make_purchase, sorted_tuples, write_sources
from tests.worked_example import WORKED_EXAMPLE

day = date.fromisoformat


class Case(NamedTuple):
    tables: dict[str, list]
    where: str
    expected: list[tuple]


def extend_worked_example(**extra_rows):
    return WORKED_EXAMPLE | {
        table: [*WORKED_EXAMPLE[table], *rows] for table, rows in extra_rows.items()
    }


# Training users 1 to 4 have 2, 3, 7 and 8 transactions, and the last two activate. Scoring user 5 has 3 transactions.
BUYER_TABLES = {
    "users": [*((user, "2024-06-01") for user in (1, 2, 3, 4)), (5, "2025-06-01")],
    "app_activity": [
        (format_user_key(3), "2025-05-31"),
        (format_user_key(4), "2025-05-31"),
    ],
    "purchases": [
        make_purchase(user, f"t{i}", "2025-05-30", site="S1" if i == 1 else "S2")
        for user, tx_count in {1: 2, 2: 3, 3: 7, 4: 8, 5: 3}.items()
        for i in range(tx_count)
    ],
}

CASES = {
    # A row loaded two days after its date is not late. Rows that differ only in load time are duplicates.
    "source_quality_report": Case(
        {
            "app_activity": [
                (format_user_key(1), "2025-01-01 23:59", "2025-01-03 23:59"),
                (format_user_key(1), "2025-01-01 23:59", "2025-01-04"),
                (None, None, "2025-01-09"),
            ]
        },
        "source_table = 'app_activity'",
        [("app_activity", 3, 1, 1, 1, 1, day("2025-01-01"), day("2025-01-01"), 1)],
    ),
    # Duplicate links still resolve to one user, and device IDs are case-sensitive.
    "attribution_coverage": Case(
        {
            "users": [(1, None), (2, None)],
            "devices": [
                (1, "own"),
                (1, "own"),
                (9, "own"),
                (1, "both"),
                (2, "both"),
                (9, "lost"),
            ],
            "app_events": [
                (device,) for device in ("own", "both", "lost", "OWN", None)
            ],
        },
        "true",
        [
            ("app_events", status, 1, 0.2)
            for status in "no_key one_user several_users unknown_user unresolved".split()
        ],
    ),
    "bridge_fanout_audit": Case(
        extend_worked_example(), "true", [("contacts", "k4", 2, 1, 1, 1)]
    ),
    # The first matching category takes precedence: "b" also has mixed signs, and "c" also has two payment methods.
    "repeated_transaction_audit": Case(
        {
            "purchases": [
                *(make_purchase(1, tx_id, "2025-01-01") for tx_id in "abcde"),
                make_purchase(1, "a", "2025-01-01", loaded_at="2025-02-01"),
                make_purchase(2, "b", "2025-01-01", amount=-10),
                make_purchase(1, "c", "2025-01-01", amount=-10, payment_method="APP"),
                make_purchase(1, "d", "2025-01-01", payment_method=None),
            ]
        },
        "true",
        [
            ("a", 2, 1, 1, "copy", 10),
            ("b", 2, 2, 2, "shared", 0),
            ("c", 2, 2, 1, "reversal", 0),
            ("d", 2, 2, 1, "other", 0),
        ],
    ),
    # User 6 registered a minute before the scoring range and then activated in the outcome week.
    "eligibility_funnel": Case(
        extend_worked_example(),
        "true",
        [
            ("scoring", "already_activated", 1, 0),
            ("scoring", "eligible", 1, 1),
            ("scoring", "outside_range", 4, 1),
            ("training", "eligible", 2, 1),
            ("training", "one_transaction", 1, 0),
            ("training", "outside_range", 3, 0),
        ],
    ),
    # A fact loaded on the anchor date itself is not late.
    "anchor_leakage_audit": Case(
        extend_worked_example(
            points_ledger=[
                (format_user_key(1), "2025-03-30", 1, "2025-03-31 23:59"),
                (format_user_key(1), "2025-03-30", 1, "2025-04-01"),
                (format_user_key(1), "2025-04-01", 1, "2025-04-02"),
                (format_user_key(1), None, 1),
            ]
        ),
        "source_table = 'points_ledger'",
        [("points_ledger", 0, 0, 0, 0, 0, 0), ("points_ledger", 1, 4, 1, 1, 1, 1)],
    ),
    # The purchase is loaded a minute before noon and the points entry exactly at noon.
    "late_data_restatement": Case(
        extend_worked_example(
            purchases=[
                make_purchase(4, "x", "2025-09-01", loaded_at="2025-10-01 11:59")
            ],
            points_ledger=[(format_user_key(4), "2025-09-01", 5, "2025-10-01 12:00")],
        ),
        "true",
        [(4, "changed", "points", 3, 3)],
    ),
    # User 5 activates on the last as-of date, which falls in the previous week's outcome window.
    "weekly_outcome_backtest": Case(
        extend_worked_example(),
        "as_of >= '2025-09-23'",
        [
            (day("2025-09-23"), 3, 1, 1, 0, 0.0, 0.0),
            (day("2025-09-30"), 1, 1, 2, 1, 1.0, 0.5),
        ],
    ),
    "feature_profile": Case(
        BUYER_TABLES,
        "feature = 'tx_count' AND population != 'train_1'",
        [
            ("score", "tx_count", 1, 0, 3, 3, 3, None, 3),
            ("train_0", "tx_count", 2, 0, 2, 3, 2.5, 0.5**0.5, 2.5),
        ],
    ),
    # The scoring value equals a bin edge, so it stays in that edge's bin. Empty bins get a share of 0.0001.
    "feature_drift": Case(
        BUYER_TABLES,
        "feature = 'tx_count'",
        [("tx_count", 4, 0.75 * math.log(4) + 3 * 0.2499 * math.log(2500))],
    ),
    "feature_correlations": Case(
        BUYER_TABLES,
        "feature_a = 'label' AND feature_b IN ('points', 'tx_count')",
        [
            ("label", "points", 4, None, None),
            ("label", "tx_count", 4, 5 / 26**0.5, 2 / 5**0.5),
        ],
    ),
    "activation_rate_by_feature_bin": Case(
        BUYER_TABLES,
        "feature = 'spend_store' OR feature = 'tx_count' AND bin IN (1, 2)",
        [
            ("spend_store", -1, None, None, 4, 2, 0.5, 1),
            ("tx_count", 1, 3, 3, 1, 0, 0, 0),
            ("tx_count", 2, 7, 7, 1, 1, 1, 2),
        ],
    ),
    # Opens at the send time and exactly a week later both match; an open one minute after that does not.
    "email_open_matching": Case(
        {
            "email_sends": [
                (contact, "2025-01-01 10:00", "Sent") for contact in "aAbc"
            ],
            "email_opens": [
                ("a", "2025-01-08 10:00", "Open"),
                ("b", "2025-01-08 10:01", "Open"),
                ("c", "2025-01-01 10:00", "Open"),
            ],
        },
        "true",
        [(day("2025-01-01"), 3, 2, 2 / 3, 84)],
    ),
    # Users 1 to 4 activate 0, 13, 14 and -1 days after the send. User 6 is assigned to both arms.
    "campaign_holdout_lift": Case(
        {
            "app_activity": [
                (format_user_key(user), f"2025-01-{day_of_month}")
                for user, day_of_month in {1: 15, 2: 28, 3: 29, 4: 14}.items()
            ],
            "campaigns": [(user, "2025-01-15", "mailed") for user in (1, 1, 2, 3, 4, 6)]
            + [
                (5, "2025-01-15", "holdout"),
                (6, "2025-01-15", "holdout"),
                (7, "2025-01-15", "Mailed"),
            ],
        },
        "true",
        [(day("2025-01-15"), 3, 2, 1, 0, 2, 2 / 3, (2 / 27) ** 0.5, 2.0)],
    ),
    # User 1 activates before registering, user 3 a day after observation ends, and user 4 is censored after five days.
    "activation_survival_curve": Case(
        {
            "users": [
                (1, "2025-09-20"),
                (2, "2025-09-20"),
                (3, "2025-09-20"),
                (4, "2025-09-25"),
            ],
            "app_activity": [
                (format_user_key(1), "2025-09-10"),
                (format_user_key(2), "2025-09-30 23:59"),
                (format_user_key(3), "2025-10-01"),
            ],
        },
        "true",
        [(day("2025-07-01"), 0, 4, 1, 0.25), (day("2025-07-01"), 10, 2, 1, 0.625)],
    ),
    # User 5 is active again two days later, which falls in the next calendar month.
    "app_retention_by_cohort": Case(
        extend_worked_example(app_activity=[(format_user_key(9), "2025-09-01")]),
        "cohort_month = '2025-09-01'",
        [(day("2025-09-01"), 0, 2, 2, 1), (day("2025-09-01"), 1, 2, 1, 0.5)],
    ),
    # 2024-12-31 and 2025-06-29 are exactly 90 days from the activation date, which is excluded from both windows.
    "spend_around_activation": Case(
        extend_worked_example(
            purchases=[
                make_purchase(1, "x", "2025-06-29", channel="APP", amount=7),
                make_purchase(1, "y", "2025-06-30"),
            ]
        ),
        "true",
        [(1, day("2025-03-31"), 6, 1, 1, 251, 7)],
    ),
    # At activation, user 1's view is exactly 30 days old and user 4's touchpoints are 36 days old.
    "last_touch_before_activation": Case(
        extend_worked_example(),
        "user_id IN (1, 4)",
        [
            (1, day("2025-03-31"), "email_sent", 1, 2),
            (4, day("2025-10-07"), "none", None, 0),
        ],
    ),
    # User 1 has one purchase at each site, so the lowest site ID breaks the tie.
    "site_activation_rates": Case(
        BUYER_TABLES, "true", [("S1", 1, 0, 0, 0), ("S2", 3, 2, 2 / 3, 4 / 3)]
    ),
    # A purchase on the activation date counts as post-activation.
    "payment_mix_by_month": Case(
        extend_worked_example(),
        "tx_month = '2025-03-01'",
        [
            (day("2025-03-01"), 0, "CASH", 3, 1, 120, 0.75),
            (day("2025-03-01"), 0, "CREDIT", 1, 1, 20, 0.25),
            (day("2025-03-01"), 1, "APP", 1, 1, 999, 1),
        ],
    ),
    # A Sunday purchase with a null time maps to ISO weekday 7, hour 0.
    "purchase_hour_profile": Case(
        extend_worked_example(
            purchases=[make_purchase(3, "x", "2024-07-07", time=None)] * 2
        ),
        "label = 0 AND iso_weekday > 5",
        [
            (0, "fuel", 6, 12, 3, 1, 3 / 8),
            (0, "fuel", 6, 18, 1, 1, 1 / 8),
            (0, "fuel", 7, 0, 2, 1, 2 / 8),
        ],
    ),
    # User 4 stays isolated despite a device ID that equals a contact key and is shared with unregistered user 9.
    "identity_clusters": Case(
        {
            "users": [(user, None) for user in (1, 2, 3, 4)],
            "contacts": [("x", "1"), ("X", "2")],
            "devices": [(2, "d"), (3, "d"), (9, "d"), (9, "x"), (4, "x")],
            "app_activity": [(format_user_key(3), "2025-01-01")],
        },
        "user_id IN (1, 4)",
        [(1, 1, 3, day("2025-01-01")), (4, 4, 1, None)],
    ),
    # One of two idle users activated, so half of the remaining idle users are forecast to activate each month.
    "lifecycle_activation_forecast": Case(
        {
            "users": [(1, "2025-08-31"), (2, "2025-08-01")],
            "app_activity": [(format_user_key(1), "2025-09-30 23:59")],
        },
        "state = 'activated' AND months_ahead < 3",
        [(0, "activated", 1), (1, "activated", 1.5), (2, "activated", 1.75)],
    ),
    # The send on user 1's activation date produces no row, and features exclude facts from the send date itself.
    "send_day_features": Case(
        extend_worked_example(),
        "true",
        [
            (1, day("2025-03-30"), 3, 5, 201, 100, 28, 1),
            (4, day("2025-09-01"), 1, 1, 15, 0, 1, 0),
        ],
    ),
    "points_balance_history": Case(
        extend_worked_example(
            points_ledger=[
                (format_user_key(1), "2025-03-30", -80),
                (format_user_key(1), "2025-03-30", None),
            ]
        ),
        "entry_date > '2020-01-01'",
        [
            (1, day("2025-03-30"), -110, -10, day("2025-03-31")),
            (1, day("2025-03-31"), 500, 490, None),
        ],
    ),
    # User 4's single email is counted twice, once per contact link.
    "user_daily_timeline": Case(
        extend_worked_example(),
        "fact_date IN ('2025-03-31', '2025-09-01')",
        [
            (1, day("2025-03-31"), 1, 999, 500, 1, 0, 1, 1),
            (4, day("2025-09-01"), 0, 0, 0, 2, 0, 1, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source_dirs = {
        name: write_sources(tmp_path_factory.mktemp(name), **case.tables)
        for name, case in CASES.items()
    }

    def run_case(name):
        return sorted_tuples(
            discover_jobs()[name](spark, source_dirs[name]).filter(CASES[name].where)
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_boundary_case_matches_expected_rows(results, name):
    expected = [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in CASES[name].expected
    ]
    assert results[name].result() == list(map(tuple, expected))
