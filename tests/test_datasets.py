"""Tests for the training, scoring and outcome datasets: hand-computed values, point-in-time correctness and options."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from forecourt import DEFAULTS, Programme, plans
from forecourt.operators.identity import MalformedKeyError
from forecourt.sources import export_notes
from tests.support import (
    collect_by_user,
    format_user_key,
    make_purchase,
    sorted_tuples,
    write_sources,
)
from tests.worked_example import WORKED_EXAMPLE

# Hand-computed values for training users 1 and 2 and scoring user 4 in the worked example.
EXPECTED_COLUMN_VALUES = {
    "user_id": (1, 2, 4),
    "label": (1, 0, 0),
    "t0": (date(2025, 3, 31), date(2025, 6, 1), None),
    "payment_group": ("CASH", "DEBIT", "VOUCHER"),
    "points": (70, 0, 0),
    "tx_count": (7, 2, 2),
    "tx_fuel": (2, 2, 0),
    "tx_store": (5, 0, 2),
    "tx_1m": (4, 2, 1),
    "tx_3m": (5, 2, 1),
    "tx_6m": (6, 2, 2),
    "spend": (351, 45, 25),
    "spend_fuel": (201, 45, None),
    "spend_store": (150, None, 25),
    "ticket_fuel": (101, 11, None),
    "ticket_store": (30, None, 13),
    "emails_sent": (1, 0, 2),
    "emails_opened": (2, 0, 0),
    "mean_gap_days": (36.2, None, 93),
    "weekend_share": (0.571, 1.333, 0.5),
    "peak_share": (0.429, 0.333, 0.5),
    "cross_sell": (1, 0, 0),
    "saw_catalog": (1, 0, 0),
    "saw_promo": (1, 0, 0),
    "saw_coupon": (0, 0, 1),
}


def write_extended_example(folder, **extra_rows):
    return write_sources(
        folder,
        **{
            name: rows + extra_rows.get(name, [])
            for name, rows in WORKED_EXAMPLE.items()
        },
    )


def test_training_set_matches_expected_values(spark, worked_example):
    training_df = plans.training_set(spark, worked_example)
    assert training_df.columns == list(EXPECTED_COLUMN_VALUES)
    assert sorted_tuples(training_df) == list(zip(*EXPECTED_COLUMN_VALUES.values()))[:2]


def test_scoring_set_matches_expected_values(spark, worked_example):
    expected = {
        name: values[2]
        for name, values in EXPECTED_COLUMN_VALUES.items()
        if name != "t0"
    }
    assert collect_by_user(plans.scoring_set(spark, worked_example)) == {4: expected}


def test_outcomes_include_unscored_users_and_exclude_returning_users(
    spark, worked_example
):
    assert sorted_tuples(plans.outcome_labels(spark, worked_example)) == [
        (4, 1),
        (6, 1),
    ]


def test_features_for_edge_case_users(spark, tmp_path):
    day, later_day = "2024-05-01", "2024-05-11"
    folder = write_sources(
        tmp_path,
        users=[(user, "2024-06-01") for user in range(1, 8)],
        app_activity=[(format_user_key(5), "2024-05-05")],
        purchases=[
            *(make_purchase(1, tx_id, day, payment_method=None) for tx_id in "ab"),
            make_purchase(1, "c", day),
            make_purchase(2, "a", day, amount=None),
            make_purchase(3, "a", day, amount=-0.5),
            make_purchase(4, None, day),
            make_purchase(5, "a", day),
            make_purchase(5, "b", later_day),
            make_purchase(6, "a", day),
            make_purchase("Imported#6", "a", later_day, merchant="SHOP_A"),
        ],
        devices=[(1, "shared"), (7, "shared")],
        app_events=[("shared", day, "view_promo")],
    )
    rows = collect_by_user(plans.assemble_features(spark, folder))
    expected = {
        1: {"payment_group": None, "saw_promo": 1},
        2: {"spend": 0, "spend_fuel": None, "ticket_fuel": None},
        3: {"ticket_fuel": -1},
        4: {"tx_count": 0, "payment_group": "CASH", "weekend_share": None},
        5: {"label": 1, "t0": date(2024, 5, 5), "tx_count": 1},
        6: {"tx_count": 1, "tx_fuel": 1, "tx_store": 1, "mean_gap_days": None},
        7: {"tx_count": 0, "peak_share": None, "saw_promo": 1},
    }
    assert {
        user: {name: rows[user][name] for name in values}
        for user, values in expected.items()
    } == expected


def test_dates_codes_and_rules_are_configurable(spark, worked_example):
    settings = DEFAULTS.changed(
        training={"cutoff": date(2025, 3, 2), "history_from": date(2024, 7, 1)},
        codes={
            "store_merchants": ["OTHER"],
            "payment_groups": {},
            "view_topics": {"brochure": "catalog"},
        },
        rules={
            "trailing_months": [2],
            "min_transactions": 1,
            "weekend_days": [1],
            "peak_hours": [12],
        },
    )
    training_df = plans.training_set(spark, worked_example, settings)
    assert training_df.columns[3:] == settings.features
    selected_df = training_df.select(
        "user_id",
        "label",
        "payment_group",
        "tx_store",
        "tx_2m",
        "weekend_share",
        "peak_share",
        "saw_brochure",
    )
    assert sorted_tuples(selected_df) == [
        (1, 0, "CREDIT CARD", 1, 1, 0.333, 0.333, 1),
        (3, 0, "CASH", 0, 0, 1.0, 1.0, 0),
    ]


def test_longer_lookback_includes_earlier_purchases(spark, worked_example):
    scoring_df = Programme(
        spark, worked_example, DEFAULTS.changed(scoring={"lookback_months": 6})
    ).scoring_set()
    assert sorted_tuples(scoring_df.select("user_id", "tx_count", "tx_fuel")) == [
        (4, 3, 1)
    ]


def test_outcome_window_must_start_after_scoring_date(spark, worked_example):
    with pytest.raises(ValueError, match="must start after"):
        plans.labelled_scoring_set(
            spark,
            worked_example,
            DEFAULTS.changed(scoring={"as_of": date(2025, 10, 31)}),
        )


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (plans.training_set, {"rules": {"min_transactions": 1}}),
        (plans.scoring_set, {"scoring": {"as_of": date(2020, 1, 1)}}),
        (plans.outcome_labels, {"outcome": {"last_day": date(2025, 10, 1)}}),
    ],
)
def test_rerun_overwrites_output_for_table_and_parquet_readers(
    spark, worked_example, tmp_path, job, change
):
    table_name = f"latest_{job.__name__}"
    first_run = sorted_tuples(
        job(spark, worked_example, output=tmp_path, table=table_name)
    )
    assert sorted_tuples(spark.table(table_name)) == first_run
    second_run = sorted_tuples(
        job(
            spark,
            worked_example,
            DEFAULTS.changed(**change),
            output=tmp_path,
            table=table_name,
        )
    )
    assert (
        first_run
        != second_run
        == sorted_tuples(job(spark, worked_example, DEFAULTS.changed(**change)))
    )
    for actual in (
        spark.table(table_name),
        spark.read.parquet(str(tmp_path)),
        pq.read_table(tmp_path),
    ):
        assert sorted_tuples(actual) == second_run


@pytest.mark.parametrize("moment", [None, "2025-10-20"])
def test_outcome_labels_validate_keys_in_all_rows(spark, tmp_path, moment):
    folder = write_sources(
        tmp_path / "in",
        app_activity=[("GUEST", moment), (format_user_key(1), "2025-10-02")],
    )
    with pytest.raises(MalformedKeyError, match="1 in app_activity"):
        plans.outcome_labels(spark, folder, strict=True)
    plans.outcome_labels(spark, folder, output=tmp_path / "out")
    assert export_notes(spark, tmp_path / "out")["malformed_keys"] == {
        "app_activity": 1
    }


def test_in_scope_malformed_keys_are_reported_or_fail_in_strict_mode(
    spark, tmp_path, caplog
):
    folder = write_extended_example(
        tmp_path / "in",
        purchases=[make_purchase(user, "g", "2025-01-01") for user in ("GUEST", None)],
    )
    with pytest.raises(MalformedKeyError, match="1 in purchases, such as 'GUEST'"):
        plans.training_set(spark, folder, output=tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()

    plans.training_set(spark, folder, output=tmp_path / "out")
    metadata = export_notes(spark, tmp_path / "out")
    assert metadata["malformed_keys"] == {
        "purchases": 1,
        "app_activity": 0,
        "points_ledger": 0,
    }
    assert metadata["features"] == DEFAULTS.features
    assert "GUEST" in caplog.text


def test_dataset_ignores_out_of_scope_malformed_keys_in_strict_mode(spark, tmp_path):
    out_of_scope_rows = [
        make_purchase("GUEST", "g", "2025-07-01", account_type="FLEET"),
        make_purchase("GUEST", "g", "2020-01-01"),
    ]
    folder = write_extended_example(tmp_path, purchases=out_of_scope_rows)
    assert plans.scoring_set(spark, folder, strict=True).count() == 1
    with pytest.raises(MalformedKeyError, match="GUEST"):
        plans.normalize_user_keys(spark, folder, strict=True)
