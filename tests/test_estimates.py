"""Tests that sketch estimates stay close to exact results, including on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forecourt import insights
from forecourt.sources import FACT_TABLES, key_column
from tests.support import (
    format_user_key,
    make_purchase,
    collect_records,
    run_sql,
    run_job_sql,
    sorted_tuples,
    write_sources,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write two months of data for one site, with user and amount cardinalities several times any sketch's capacity."""
    users = [n % 150 if n % 3 == 0 else n % 70_000 for n in range(150_000)]
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        purchases=[
            make_purchase(
                user, "a", f"2025-0{1 + n % 2}-15", amount=n * 7919 % 99_991 / 100
            )
            for n, user in enumerate(users)
        ],
        app_activity=[
            (format_user_key(user), "2025-01-20") for user in range(40_000, 100_000)
        ],
    )


@pytest.fixture(params=["awkward", "crowded", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_non_null_rows(folder, statement_name, *columns):
    return sorted_tuples(
        run_job_sql(folder, statement_name).select(columns).drop_null()
    )


def test_trailing_buyers(spark, folder):
    buyers = defaultdict(set)
    for site, day, user in get_non_null_rows(
        folder, "consumer_purchases", "site", "tx_date", "user_id"
    ):
        buyers[site, day.year * 12 + day.month].add(user)
    actual = collect_records(insights.approx_trailing_buyers(spark, folder))
    assert len(actual) == len(buyers)
    for row in actual:
        month = row["tx_month"].year * 12 + row["tx_month"].month
        for months in (1, 3, 6):
            exact_buyers = set().union(
                *(
                    buyers.get((row["site"], month - offset), ())
                    for offset in range(months)
                )
            )
            assert row[f"buyers_{months}m"] == pytest.approx(
                len(exact_buyers), rel=0.03, abs=1
            )


def test_ticket_quantiles(spark, folder):
    amounts = defaultdict(list)
    for amount, day, category in get_non_null_rows(
        folder, "consumer_purchases", "amount", "tx_date", "category"
    ):
        amounts[day.replace(day=1), category].append(amount)
    actual = collect_records(insights.approx_ticket_quantiles(spark, folder))
    assert len(actual) == len(amounts)
    for row in actual:
        sorted_amounts = amounts[row["tx_month"], row["category"]]
        assert row["row_count"] == len(sorted_amounts)
        for percentile in (50, 90, 99):
            min_rank = bisect_left(sorted_amounts, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(sorted_amounts, row[f"p{percentile}"])
            tolerance = 0.002 * len(sorted_amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(sorted_amounts)
                <= max_rank + tolerance
            )


def test_heavy_keys(spark, folder):
    actual = sorted_tuples(insights.approx_heavy_keys(spark, folder))
    for table in FACT_TABLES:
        column = (
            "lower(contact_key)" if table.startswith("email") else key_column(table)
        )
        exact_counts = Counter(
            run_sql(folder, f"SELECT {column} FROM {table}")
            .column(0)
            .drop_null()
            .to_pylist()
        )
        row_count, estimates = exact_counts.total(), {
            value: estimate for name, value, estimate in actual if name == table
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.002 * row_count
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert (
                exact_counts[value] >= 0.001 * row_count
                and abs(estimate - exact_counts[value]) <= 0.001 * row_count
            )


def test_audience_overlap(spark, folder):
    opens = [
        row[1:]
        for row in get_non_null_rows(
            folder, "user_emails", "kind", "event_on", "user_id"
        )
        if row[0] == "open"
    ]
    audiences = defaultdict(lambda: defaultdict(set))
    for name, rows in {
        "app_payers": get_non_null_rows(
            folder, "app_transactions", "activity_on", "user_id"
        ),
        "buyers": get_non_null_rows(folder, "consumer_purchases", "tx_date", "user_id"),
        "openers": opens,
        "viewers": get_non_null_rows(folder, "user_views", "event_date", "user_id"),
    }.items():
        for day, user in rows:
            audiences[day.replace(day=1)][name].add(user)

    actual = sorted_tuples(insights.approx_audience_overlap(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (m, *pair) for m in audiences for pair in combinations(audiences[m], 2)
    )
    for month, name_a, name_b, users_a, users_b, users_both in actual:
        a = audiences[month][name_a]
        b = audiences[month][name_b]
        assert (users_a, users_b) == pytest.approx((len(a), len(b)), rel=0.03)
        assert abs(users_both - len(a & b)) <= 0.03 * len(a | b) and users_both <= min(
            users_a, users_b
        )
