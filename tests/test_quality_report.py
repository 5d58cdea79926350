"""Test the source quality report's shuffle volume, and its accuracy and partition balance under skew and duplicates."""

import pytest

from forecourt import audits
from forecourt.audits.sources import _repartition_by_salted_key
from forecourt.operators.shuffles import TASK_BYTES_OPTION
from tests.support import (
    assert_same_rows,
    make_purchase,
    rows_moved,
    session_options,
    run_job_sql,
    write_sources,
)
from tests.test_skew import largest_task_share


@pytest.mark.parametrize(
    "options", [{}, {TASK_BYTES_OPTION: 2000}], ids=["small", "many tasks"]
)
def test_each_row_is_shuffled_once(spark, tmp_path, options):
    source_dir = write_sources(
        tmp_path,
        purchases=[
            make_purchase(user, str(user), "2025-01-01") for user in range(2000)
        ],
    )
    with session_options(spark, options), rows_moved(spark) as metrics:
        report = audits.source_quality_report(spark, source_dir).toArrow()
    assert 2000 <= metrics["shuffled"] < 2200
    assert_same_rows(report, run_job_sql(source_dir, "source_quality_report"))


@pytest.mark.usefixtures("as_if_large")
def test_counts_are_exact_with_skewed_keys_null_keys_and_duplicates(spark, tmp_path):
    skewed_rows = [
        make_purchase(user, str(i // 2), "2025-01-01")
        for user in (1, None)
        for i in range(300)
    ]
    load_times = ("2025-01-03", "2025-01-04", None)
    duplicates = [
        make_purchase(user, "same", "2025-01-01", loaded_at=loaded_at)
        for user in (1, 2)
        for loaded_at in load_times
    ] * 50
    near_duplicates = [
        make_purchase(3, None, None, site=site, payment_method=method)
        for site in (None, "", "x")
        for method in (None, "", "x")
    ]
    contacts = [(None, None)] * 100 + [
        ("a", "1"),
        ("A", "1"),
        ("a ", "1"),
        ("", None),
        (None, ""),
    ]
    source_dir = write_sources(
        tmp_path,
        purchases=[*skewed_rows, *duplicates, *near_duplicates, *near_duplicates],
        contacts=contacts,
    )
    assert_same_rows(
        audits.source_quality_report(spark, source_dir),
        run_job_sql(source_dir, "source_quality_report"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "value",
    ["id", "if(id % 2 = 0, 0, id)"],
    ids=["different rows", "copies of one row"],
)
def test_salting_distributes_skewed_key_across_partitions(spark, value):
    df = spark.range(6000).selectExpr(
        "1 AS rows", "if(id % 2 = 0, 0, id) AS key", f"{value} AS value"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            largest_task_share(_repartition_by_salted_key(df, "key", ["key", "value"]))
            < 0.35
        )
