"""Synthetic source data for six users, small enough to calculate the expected results by hand."""

from tests.support import format_user_key, make_purchase

WORKED_EXAMPLE = {
    "users": [
        (1, "2024-01-01 08:00"),
        (2, "2025-03-01 23:00"),
        (3, "2024-06-01 12:00"),
        (4, "2025-05-30 00:00"),
        (5, "2025-07-01 12:00"),
        (6, "2025-05-29 23:59"),
    ],
    "app_activity": [
        (format_user_key(1), "2025-03-31 10:00"),
        (format_user_key(1), "2025-04-15 09:00"),
        (format_user_key(2), "2025-06-01 00:00"),
        (format_user_key(4), "2025-10-07 23:59"),
        (format_user_key(5), "2025-09-30 23:00"),
        (format_user_key(5), "2025-10-02 12:00"),
        (format_user_key(6), "2025-10-01 00:00"),
    ],
    "purchases": [
        # User 1's anchor date is a month end; a1, a2 and a3 are exactly six, three and one month before it.
        make_purchase(
            1,
            "a1",
            "2024-09-30",
            time="07:00",
            payment_method="CREDIT CARD",
            amount=100,
        ),
        make_purchase(
            1,
            "a2",
            "2024-12-31",
            time="09:59",
            payment_method="CREDIT CARD",
            amount=101,
        ),
        make_purchase(
            1,
            "a3",
            "2025-02-28",
            time="10:00",
            merchant="SHOP_A",
            payment_method="CREDIT POS",
        ),
        make_purchase(
            1,
            "a4",
            "2025-03-01",
            time=None,
            merchant="SHOP_B",
            payment_method="CREDIT POS",
            amount=20,
        ),
        make_purchase(
            1,
            "a5",
            "2025-03-02",
            time="20:59",
            merchant="SHOP_A",
            payment_method="COINS",
            amount=30,
        ),
        make_purchase(
            1,
            "a6",
            "2025-03-02",
            time="21:00",
            merchant="SHOP_A",
            payment_method="COINS",
            amount=40,
        ),
        make_purchase(
            1,
            "a7",
            "2025-03-30",
            time="17:59",
            merchant="SHOP_A",
            payment_method="COINS",
            amount=50,
        ),
        make_purchase(
            1, "a8", "2025-03-31", time="08:00", payment_method="APP", amount=999
        ),
        make_purchase(
            1, "a9", "2025-01-15", merchant="OTHER", payment_method="APP", amount=999
        ),
        # User 2 has a single purchase date, a duplicate tx_id, a null tx_id and a tie between payment methods.
        make_purchase(2, "b1", "2025-05-31", payment_method="DEBIT POS"),
        make_purchase(2, "b1", "2025-05-31", payment_method="DEBIT POS"),
        make_purchase(2, "b2", "2025-05-31", payment_method="VOUCHER", amount=20),
        make_purchase(
            2, None, "2025-05-31", time="18:00", payment_method="VOUCHER", amount=5
        ),
        # User 3 has two identical rows for a single transaction.
        make_purchase(3, "c1", "2024-07-01"),
        make_purchase(3, "c1", "2024-07-01"),
        # User 4 has purchases on either side of each scoring window boundary.
        make_purchase(4, "d0", "2025-05-29", amount=999),
        make_purchase(
            4,
            "d1",
            "2025-05-30",
            time="06:59",
            merchant="SHOP_A",
            payment_method="VOUCHER",
        ),
        make_purchase(
            4,
            "d2",
            "2025-08-31",
            time="19:00",
            merchant="SHOP_B",
            payment_method="VOUCHER",
            amount=15,
        ),
        make_purchase(4, "d3", "2025-09-30", time="08:00", amount=999),
    ],
    "points_ledger": [
        (format_user_key(1), "2020-01-01", 100),
        (format_user_key(1), "2025-03-30", -30),
        (format_user_key(1), "2025-03-31", 500),
    ],
    "contacts": [("AbC", "1"), (None, "2"), ("k4", "4"), ("K4", "4")],
    "email_sends": [
        ("abc", "2025-03-30 23:59", "Sent"),
        ("ABC", "2025-03-31 00:00", "Sent"),
        ("abc", "2025-01-01 12:00", "Bounce"),
        (None, "2025-01-01 12:00", "Sent"),
        ("k4", "2025-09-01 12:00", "Sent"),
    ],
    "email_opens": [
        ("ABC", "2025-02-01 12:00", "Open"),
        ("abc", "2025-02-02 12:00", "Open"),
    ],
    "devices": [(1, "dev1"), (2, None), (4, "dev4")],
    "app_events": [
        ("dev1", "2025-03-01", "view_promo_catalog"),
        ("dev1", "2025-03-02", "tap_coupon"),
        ("dev1", "2025-03-31", "view_coupon"),
        (None, "2025-03-01", "view_promo"),
        ("dev4", "2025-09-01", "viewXcoupon"),
    ],
}
