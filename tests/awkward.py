"""Small synthetic source tables with a high rate of edge cases.

Values are drawn from short lists, so ids collide, dates fall on every period boundary and ties are frequent.
The data is skewed: one user, one contact key and one device each account for about a third of their tables.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.support import format_user_key

HOUSE_CARD = 7
USER_IDS = [*range(90), 2**40, 2**63 - 1]
UNREGISTERED_IDS = [500, 501]

BOUNDARY_DATES = [
    date.fromisoformat(day) + timedelta(days=shift)
    for day in (
        "2024-01-01 2024-02-29 2024-10-31 2025-01-31 2025-03-01 2025-03-09 2025-03-31 2025-05-23 2025-05-30 "
        "2025-06-01 2025-06-30 2025-08-30 2025-09-23 2025-09-30 2025-10-07"
    ).split()
    for shift in (-1, 0, 1)
]

# 02:30 does not exist on 2025-03-09 in North American time zones (DST gap).
TIMES = [
    time(0),
    time(2, 30),
    time(6, 59, 59),
    time(7),
    time(9, 59),
    time(10),
    time(18),
    time(21),
    time.max,
]

MALFORMED_KEYS = [
    "",
    "GUEST",
    "Customer#",
    "Customer#-5",
    "Customer#+5",
    "Customer# 5",
    "Customer#5\n",
    "Customer#5.0",
    "Customer#٥",
    f"Customer#{2**63}",
]
PAYMENT_LABELS = [
    "CASH",
    "COINS",
    "CREDIT CARD",
    "CREDIT POS",
    "DEBIT POS",
    "APP",
    "cash",
    "",
    "1",
    "Ｚ",
    "😀",
    None,
]
AMOUNTS = ["0.50", "-0.50", "0.01", "100", "101", "-33.33", "0", None]
CAMPAIGN_ARMS = ["mailed", "holdout"] * 6 + ["Mailed", "holdout ", "", None]
EVENT_NAMES = [
    "view_promo",
    "view_coupon_list",
    "view_catalog",
    "view_promo_catalog",
    "viewXcoupon",
    "view\npromo",
    "view😀cata",
    "coup view-promo",
    "viewpromo",
    "view__promo",
    "VIEW_PROMO",
    "tap_promo",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every source table, as tuples in column order."""
    rng = random.Random(seed)
    choice = rng.choice

    def with_probability(probability, value, otherwise):
        return value if rng.random() < probability else otherwise

    def random_date():
        typical_date = date(2025, 10, 15) - timedelta(
            days=int(700 * rng.random() ** 1.5)
        )
        return with_probability(
            0.03,
            choice([None, None, date.min, date.max]),
            with_probability(0.4, choice(BOUNDARY_DATES), typical_date),
        )

    def random_timestamp(event_date):
        return event_date and datetime.combine(event_date, choice(TIMES))

    def random_load_timestamp(event_date):
        if event_date in (None, date.max):
            return random_timestamp(random_date())
        return with_probability(
            0.05,
            None,
            random_timestamp(
                event_date + timedelta(days=choice([0, 1, 1, 1, 2, 3, 60, 200]))
            ),
        )

    def random_user_key(user_id):
        variants = [
            f"Imported#{user_id}",
            f"😀ustomer#{user_id:030d}/old-card",
            None,
            choice(MALFORMED_KEYS),
        ]
        return with_probability(0.2, choice(variants), format_user_key(user_id))

    def random_user_id():
        return with_probability(0.33, HOUSE_CARD, choice(USER_IDS + UNREGISTERED_IDS))

    def random_contact_key():
        key = with_probability(0.33, "Shared-Buzón", f"Ct{rng.randrange(110)}")
        return choice(
            [
                key,
                key,
                key.upper(),
                key.lower(),
                with_probability(0.3, choice([None, "", key + " "]), key),
            ]
        )

    def random_device_id(hot_key_rate=0.33):
        return with_probability(
            hot_key_rate,
            "demo",
            with_probability(
                0.05, choice([None, "DEMO", "ct1"]), f"dev{rng.randrange(150)}"
            ),
        )

    def make_purchase_row():
        event_date = random_date()
        return (
            random_user_key(random_user_id()),
            with_probability(
                0.35, choice(["A", "B", "a", "", None]), f"T{rng.randrange(3000)}"
            ),
            event_date,
            with_probability(0.1, None, random_timestamp(event_date)),
            choice(["FUEL"] * 9 + ["SHOP_A", "SHOP_B"] * 4 + ["fuel", None]),
            choice(["APP", "TILL", "POS"] * 7 + [" POS", None]),
            choice(["PERSON"] * 25 + ["FLEET", None]),
            choice(["S1", "S2", "S3", "s1", None]),
            choice(PAYMENT_LABELS),
            with_probability(
                0.003,
                "9999999999999999.99",
                with_probability(0.5, choice(AMOUNTS), rng.randrange(9000) / 100),
            ),
            random_load_timestamp(event_date),
        )

    def make_activity_row(user_id, event_date):
        return (
            random_user_key(user_id),
            random_timestamp(event_date),
            random_load_timestamp(event_date),
        )

    def make_email_row(event_types):
        event_date = random_date()
        return (
            random_contact_key(),
            random_timestamp(event_date),
            choice(event_types),
            random_load_timestamp(event_date),
        )

    def add_duplicates(rows):
        reloaded_rows = [
            (*row[:-1], random_timestamp(random_date()))
            for row in rng.sample(rows, len(rows) // 20)
        ]
        all_rows = rows + rng.sample(rows, len(rows) // 10) + reloaded_rows
        return rng.sample(all_rows, len(all_rows))

    active_user_ids = [
        user_id
        for user_id in USER_IDS + UNREGISTERED_IDS
        if user_id != HOUSE_CARD and rng.random() < 0.6
    ]
    duplicate_purchases = [
        (
            format_user_key(HOUSE_CARD),
            "A",
            date(2025, 5, 30),
            None,
            "FUEL",
            "TILL",
            "PERSON",
            "S1",
            "CASH",
            5,
            None,
        )
    ]
    return {
        "users": [
            (
                user_id,
                random_timestamp(
                    date(2024, 3, 1) if user_id == HOUSE_CARD else random_date()
                ),
            )
            for user_id in [*USER_IDS, -3]
        ],
        "purchases": add_duplicates(
            [make_purchase_row() for _ in range(2500)] + duplicate_purchases * 200
        ),
        "app_activity": add_duplicates(
            [
                make_activity_row(user_id, random_date())
                for user_id in active_user_ids
                for _ in range(choice([1, 1, 2]))
            ]
            + [
                make_activity_row(user_id, date(2025, 10, 1 + user_id % 8))
                for user_id in range(10, 90, 3)
            ]
            + [make_activity_row(active_user_ids[0], random_date()) for _ in range(70)]
        ),
        "points_ledger": add_duplicates(
            [
                (
                    random_user_key(random_user_id()),
                    event_date,
                    choice(AMOUNTS),
                    random_load_timestamp(event_date),
                )
                for event_date in (random_date() for _ in range(600))
            ]
        ),
        "email_sends": add_duplicates(
            [make_email_row(["Sent"] * 8 + ["sent", "Open", None]) for _ in range(900)]
        ),
        "email_opens": add_duplicates(
            [make_email_row(["Open"] * 8 + ["Open ", "Sent", None]) for _ in range(700)]
        ),
        "contacts": [
            (
                random_contact_key(),
                with_probability(
                    0.1,
                    choice([None, "", "N/A", "-3", " 4", "007"]),
                    str(choice(USER_IDS + [500])),
                ),
            )
            for _ in range(120)
        ]
        + [
            ("shared-buzón", str(user_id))
            for user_id in (HOUSE_CARD, active_user_ids[0])
        ],
        "devices": [
            (
                with_probability(0.05, choice([None, -3]), random_user_id()),
                random_device_id(hot_key_rate=0.02),
            )
            for _ in range(150)
        ],
        "app_events": add_duplicates(
            [
                (
                    random_device_id(),
                    event_date,
                    choice(EVENT_NAMES),
                    random_load_timestamp(event_date),
                )
                for event_date in (random_date() for _ in range(900))
            ]
        ),
        "campaigns": [
            (
                with_probability(0.03, None, random_user_id()),
                choice([*BOUNDARY_DATES[-12:], None]),
                choice(CAMPAIGN_ARMS),
            )
            for _ in range(900)
        ]
        + [(HOUSE_CARD, date(2024, 1, 10), "mailed")],
    }
