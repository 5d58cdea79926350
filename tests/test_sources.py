"""Tests for reading source tables and validating their schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt import plans, streaming
from forecourt.sources import SCHEMAS, SchemaError, Sources
from tests.support import (
    arrow_table,
    assert_same_rows,
    session_options,
    run_job_sql,
    sorted_tuples,
    write_sources,
)
from tests.worked_example import WORKED_EXAMPLE


@pytest.mark.parametrize(
    "job",
    [plans.training_set, plans.publish_model_datasets, streaming.stream_points_balance],
)
def test_invalid_schema_fails_job_before_writing(spark, tmp_path, job):
    source_dir = write_sources(tmp_path / "in", **WORKED_EXAMPLE)
    ledger = arrow_table("points_ledger", WORKED_EXAMPLE["points_ledger"])
    invalid_ledger = ledger.drop_columns(["entry_date", "amount"]).append_column(
        "amount", ledger["amount"].cast(pa.float64())
    )
    pq.write_table(invalid_ledger, f"{source_dir}/points_ledger.parquet")
    with pytest.raises(
        SchemaError,
        match=r"points_ledger: entry_date is missing; amount is double, not decimal",
    ):
        job(spark, source_dir, output=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_reads_partitioned_source_with_extra_columns(spark, worked_example, tmp_path):
    purchases_df = Sources(spark, worked_example)["purchases"].selectExpr(
        "*", "'till 3' AS note"
    )
    purchases_df.write.partitionBy("tx_date").parquet(
        str(tmp_path / "purchases.parquet")
    )
    assert Sources(spark, tmp_path)["purchases"].columns == SCHEMAS["purchases"].names
    assert_same_rows(
        plans.scoped_transactions(spark, tmp_path),
        run_job_sql(worked_example, "scoped_transactions"),
    )


@pytest.mark.usefixtures("other_time_zone")
def test_timestamps_keep_wall_clock_time_when_ntz_inference_is_disabled(
    spark, worked_example
):
    with session_options(
        spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
    ):
        actual_df = plans.scoped_transactions(spark, worked_example)
        assert_same_rows(actual_df, run_job_sql(worked_example, "scoped_transactions"))


def test_sources_can_be_catalog_tables_or_dataframes(spark, worked_example):
    activity_df = Sources(spark, worked_example)["app_activity"]
    spark.sql("CREATE DATABASE IF NOT EXISTS loyalty")
    activity_df.write.saveAsTable("loyalty.app_activity", format="orc")
    for source in ("catalog:loyalty", {"app_activity": activity_df}):
        assert sorted_tuples(plans.outcome_labels(spark, source)) == [(4, 1), (6, 1)]
    assert sorted_tuples(
        streaming.stream_outcome_labels(spark, "catalog:loyalty").select("user_id")
    ) == [(4,), (6,)]
