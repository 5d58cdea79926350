"""Tests that large inputs increase the task count rather than the task size, without changing results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt import DEFAULTS, Programme, insights, models, plans
from forecourt.config import month_ends
from forecourt.operators.shuffles import TASK_BYTES_OPTION, estimate_task_count
from forecourt.operators.skew import MIN_HEAVY_ROWS_OPTION
from forecourt.runtime import materialize, stored_bytes
from tests.support import (
    LARGE_INPUT_OPTIONS,
    assert_same_rows,
    make_purchase,
    session_options,
    run_job_sql,
    write_sources,
)
from tests.test_plans import explain_plan


@pytest.fixture
def small_tasks(spark, awkward):
    """Lower the target task size so the purchases table alone needs more tasks than there are cores."""
    size_bytes = stored_bytes(spark.read.parquet(f"{awkward}/purchases.parquet"))
    num_tasks = spark.sparkContext.defaultParallelism + 8
    with session_options(
        spark, LARGE_INPUT_OPTIONS | {TASK_BYTES_OPTION: size_bytes // num_tasks}
    ):
        yield


def no_heavy_keys(spark):
    """Disable heavy-key handling, which would otherwise apply to most users in such a small dataset."""
    return session_options(spark, {MIN_HEAVY_ROWS_OPTION: 10**9})


def largest_task_share(df):
    partition_sizes = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.usefixtures("small_tasks")
def test_task_count_scales_with_stored_size_and_ignores_optimizer_estimates(
    spark, awkward
):
    df = spark.read.parquet(f"{awkward}/purchases.parquet")
    assert (
        estimate_task_count(df.union(df))
        == estimate_task_count(df, copies=2)
        == pytest.approx(2 * estimate_task_count(df), abs=1)
    )
    assert (
        estimate_task_count(
            materialize(df.join(df.select("tx_id").distinct(), "tx_id"))
        )
        is None
    )
    assert estimate_task_count(spark.range(1)) is None


@pytest.mark.usefixtures("small_tasks")
def test_send_day_features_are_distributed_across_partitions(spark, awkward):
    with no_heavy_keys(spark):
        features_df = plans.send_day_features(spark, awkward)
    assert largest_task_share(features_df) < 0.4
    assert_same_rows(features_df, run_job_sql(awkward, "send_day_features"))
    assert_same_rows(
        plans.send_day_features(spark, awkward),
        run_job_sql(awkward, "send_day_features"),
    )


@pytest.mark.usefixtures("small_tasks")
def test_payment_mix_sets_partition_counts_for_purchase_shuffles(spark, awkward):
    payment_mix_df = insights.payment_mix_by_month(spark, awkward)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*(?:_salt|slice|tx_id)#.*\), (\w+)",
        explain_plan(payment_mix_df),
    )
    assert shuffles == ["REPARTITION_BY_NUM"] * 3
    assert_same_rows(payment_mix_df, run_job_sql(awkward, "payment_mix_by_month"))


@pytest.mark.usefixtures("small_tasks")
def test_snapshot_features_are_distributed_across_partitions(spark, awkward):
    programme = Programme(spark, awkward)
    cohort = programme.scoring_cohort(
        month_ends(DEFAULTS.scoring.as_of, 12), recent_only=False
    )
    with no_heavy_keys(spark):
        assert largest_task_share(programme.purchase_features(cohort)) < 0.4
    assert_same_rows(
        plans.scoring_snapshot_backfill(spark, awkward),
        run_job_sql(awkward, "scoring_snapshot_backfill"),
    )


@pytest.mark.usefixtures("as_if_large")
def test_walk_forward_snapshots_are_distributed_across_partitions(spark, awkward):
    size_bytes = stored_bytes(spark.read.parquet(f"{awkward}/app_activity.parquet"))
    bytes_per_task = size_bytes // spark.sparkContext.defaultParallelism
    with no_heavy_keys(spark), session_options(
        spark, {TASK_BYTES_OPTION: bytes_per_task}
    ):
        scores_df = models.walk_forward_scores(spark, awkward, scored_months=1)
    assert scores_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert_same_rows(
        scores_df.select("user_id"),
        run_job_sql(awkward, "scoring_set").select(["user_id"]),
    )


@pytest.mark.usefixtures("small_tasks")
def test_daily_timelines_are_distributed_across_partitions(spark, awkward):
    with no_heavy_keys(spark):
        timeline_df = plans.user_daily_timeline(spark, awkward)
    assert largest_task_share(timeline_df) < 0.4
    assert_same_rows(timeline_df, run_job_sql(awkward, "user_daily_timeline"))
    assert_same_rows(
        plans.user_daily_timeline(spark, awkward),
        run_job_sql(awkward, "user_daily_timeline"),
    )


def test_large_load_splits_month_across_write_tasks(spark, tmp_path):
    purchases = [
        make_purchase(i, str(i), f"2025-03-{i % 31 + 1:02d}", merchant=merchant)
        for i in range(620)
        for merchant in ("FUEL", "OTHER")
    ]
    source_dir = write_sources(tmp_path / "source", purchases=purchases)
    with session_options(
        spark,
        {
            TASK_BYTES_OPTION: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        totals_df = plans.validated_purchase_load(
            spark, source_dir, output=tmp_path / "load"
        )
    assert_same_rows(totals_df, run_job_sql(source_dir, "validated_purchase_load"))
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "load/purchases").rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 620 and max(rows_per_file) < 620
