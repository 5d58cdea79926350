"""Test that physical plans scale to large inputs by checking their scans, shuffles and broadcasts."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from forecourt import DEFAULTS, Programme
from forecourt.sources import DATE_COLUMNS
from tests.support import (
    arrow_table,
    make_purchase,
    rows_moved,
    sample_tables_path,
    session_options,
    sorted_tuples,
    write_sources,
)

UNSCALABLE_OPERATORS = (
    "Python",
    "Cartesian",
    "NestedLoop",
    "Expand",
    "SinglePartition",
)


def explain_plan(df):
    with session_options(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.fixture
def programme(spark):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield Programme(spark, sample_tables_path("sf0.001"))


@pytest.mark.parametrize(
    ("dataset", "end"), [("training_set", "2025-06-01"), ("scoring_set", "2025-09-30")]
)
def test_fact_tables_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    programme, dataset, end
):
    plan = explain_plan(getattr(programme, dataset)())
    assert not [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "Broadcast")
        if operator in plan
    ]
    for table in (
        "purchases",
        "points_ledger",
        "email_sends",
        "email_opens",
        "app_events",
    ):
        (scan,) = find_file_scans(plan, table)
        assert f"LessThan({DATE_COLUMNS[table]},{end}" in scan
        assert "loaded_at" not in scan and "site" not in scan
    assert "In(merchant, [FUEL,SHOP_A,SHOP_B])" in find_file_scans(plan, "purchases")[0]


def test_purchase_features_reuse_join_partitioning(programme):
    plan = explain_plan(
        programme.purchase_features(programme.training_cohort().materialized())
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L, \d+\)", plan))
        == plan.count("Exchange")
        == 2
    )


def test_outcome_labels_need_one_shuffle(programme):
    assert explain_plan(programme.outcome_labels()).count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_skewed_user_is_repartitioned_by_transaction(spark, awkward):
    plan = explain_plan(Programme(spark, awkward).training_set())
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, t0#\d+, tx_id#", plan)


@pytest.mark.usefixtures("as_if_large")
def test_malformed_and_skewed_key_profile_is_computed_once_and_reused(spark, awkward):
    programme = Programme(spark, awkward)
    period = DEFAULTS.training
    profile = programme.buyer_keys(period.history_from, period.cutoff)
    assert profile.heavy and not find_file_scans(
        explain_plan(profile.suspects), "purchases"
    )
    cohort = programme.training_cohort().materialized()
    with rows_moved(spark) as metrics:
        programme.purchase_features(cohort)
    assert metrics["scanned"] == 0


def test_purchases_are_shuffled_once_regardless_of_anchor_count(spark, tmp_path):
    purchases = [make_purchase(1, str(i), "2025-07-01") for i in range(1000)]
    programme = Programme(
        spark, write_sources(tmp_path, users=[(1, "2025-07-01")], purchases=purchases)
    )
    cohort = programme.scoring_cohort(
        [date(2025, 8, day) for day in range(1, 11)]
    ).materialized()
    with rows_moved(spark) as metrics:
        assert (
            sorted_tuples(programme.purchase_features(cohort).select("tx_count"))
            == [(1000,)] * 10
        )
    assert metrics["shuffled"] < 1100


def test_date_filters_prune_row_groups_outside_cohort_window(spark, tmp_path):
    purchases = [
        make_purchase(1, str(day), str(date(2023, 1, 1) + timedelta(days=day)))
        for day in range(1000)
    ]
    source_dir = write_sources(tmp_path, users=[(1, "2025-07-01")])
    pq.write_table(
        arrow_table("purchases", purchases),
        tmp_path / "purchases.parquet",
        row_group_size=20,
    )
    programme = Programme(spark, source_dir)
    cohort = programme.scoring_cohort().materialized()
    with rows_moved(spark) as metrics:
        assert sorted_tuples(
            programme.purchase_features(cohort).select("tx_count")
        ) == [(120,)]
    assert 120 < metrics["scanned"] < 170


@pytest.mark.parametrize(("days", "broadcast"), [(1, True), (200, False)])
def test_cohort_broadcast_depends_on_row_count_not_compressed_size(
    spark, tmp_path, days, broadcast
):
    programme = Programme(
        spark,
        write_sources(tmp_path, users=[(user, "2024-01-01") for user in range(500)]),
    )
    dates = [date(2025, 1, 1) + timedelta(days=day) for day in range(days)]
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        members = (
            programme.scoring_cohort(dates, recent_only=False).materialized().members
        )
        joined = (
            spark.range(10**7)
            .toDF("user_id")
            .join(members.select("user_id", "t0"), "user_id")
        )
        assert ("Broadcast" in explain_plan(joined)) == broadcast
    assert members.count() == 500 * days
