"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

import threading
import time
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import DEFAULTS, StoredTable, build_session, streaming
from forecourt.streaming import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LandingZone,
    arrow_table,
    assert_same_rows,
    format_user_key,
    make_purchase,
    rows_moved,
    session_options,
    run_job_sql,
    sorted_tuples,
)

STREAMED_TABLES = {
    "stream_outcome_labels": ["app_activity"],
    "stream_purchase_features": ["purchases"],
    "stream_scoring_eligibility": ["purchases"],
    "stream_points_balance": ["points_ledger"],
    "stream_email_engagement": ["email_sends", "email_opens"],
    "stream_app_views": ["app_events"],
    "stream_open_conversions": ["email_opens", "app_activity"],
}


@pytest.fixture
def landing(spark, tmp_path):
    with session_options(spark, {"spark.sql.shuffle.partitions": 3}):
        yield LandingZone(tmp_path / "in")


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash right after the last batch was written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_stream_matches_batch_after_restart_and_replay(
    spark, awkward, landing, tmp_path, name
):
    job = getattr(streaming, name)
    tables = generate_edge_case_tables()
    output_dir = tmp_path / "out"
    for table in set(tables) - set(STREAMED_TABLES[name]):
        landing.deliver(table, tables[table])

    for parts in ([0, 1], [2]):
        for part in parts:
            for table in STREAMED_TABLES[name]:
                landing.deliver(table, tables[table][part::3])
        result_df = job(
            spark, landing.folder, output=output_dir, pace=Pace(files_per_batch=1)
        )
        assert_same_rows(result_df, run_job_sql(landing.folder, name))
        remove_last_commit(output_dir)

    table = StoredTable(spark, output_dir / "result")
    assert table.version == 3
    assert_same_rows(table.read(), run_job_sql(awkward, name))


def test_late_arriving_transaction_updates_or_retracts_outcome(
    spark, landing, tmp_path
):
    def collect_outcomes():
        return sorted_tuples(
            streaming.stream_outcome_labels(
                spark, landing.folder, output=tmp_path / "out"
            ).drop("outcome")
        )

    assert collect_outcomes() == []
    landing.deliver(
        "app_activity",
        [(format_user_key(1), "2025-10-03"), (format_user_key(2), "2025-10-07 23:59")],
    )
    assert collect_outcomes() == [(1, date(2025, 10, 3)), (2, date(2025, 10, 7))]
    landing.deliver(
        "app_activity",
        [(format_user_key(1), "2023-01-01"), (format_user_key(2), "2025-10-01")],
    )
    assert collect_outcomes() == [(2, date(2025, 10, 1))]


def test_late_purchase_updates_mean_gap_and_duplicate_tx_id_counts_once(spark, landing):
    landing.deliver(
        "purchases",
        [make_purchase(1, "a", "2025-06-01"), make_purchase(1, "b", "2025-06-21")],
    )
    landing.deliver(
        "purchases",
        [make_purchase(1, "c", "2025-06-04"), make_purchase(1, "b", "2025-06-21")],
    )
    result_df = streaming.stream_purchase_features(
        spark, landing.folder, pace=Pace(files_per_batch=1)
    )
    assert sorted_tuples(result_df.select("tx_count", "spend", "mean_gap_days")) == [
        (3, 40, 10.0)
    ]


def test_purchase_features_store_deduplicated_state_outside_checkpoint(
    spark, landing, tmp_path
):
    rows = [
        make_purchase(user, f"t{day}", f"2025-06-{day:02d}")
        for user in (1, 2)
        for day in range(1, 21)
    ]
    landing.deliver("purchases", rows * 3)
    landing.deliver("purchases", rows)
    streaming.stream_purchase_features(
        spark, landing.folder, output=tmp_path / "out", pace=Pace(files_per_batch=1)
    )
    assert StoredTable(spark, tmp_path / "out/seen").read().count() == len(rows) + 2
    assert not (tmp_path / "out/checkpoint/state").exists()


def test_small_batch_on_large_result_shuffles_and_writes_only_affected_keys(
    spark, landing, tmp_path
):
    def ingest_purchases(user_ids):
        landing.deliver(
            "purchases",
            [
                make_purchase(user, f"t{len(user_ids)}", "2025-06-01")
                for user in user_ids
            ],
        )
        return streaming.stream_purchase_features(
            spark, landing.folder, output=tmp_path / "out"
        )

    ingest_purchases(range(20_000))
    ingest_purchases([5])
    with rows_moved(spark) as metrics:
        result_df = ingest_purchases([0, 19_999])
    assert 0 < metrics["shuffled"] < 200 and metrics["written"] < 50
    assert sorted_tuples(result_df.filter("tx_count > 1").select("user_id")) == [
        (0,),
        (5,),
        (19_999,),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "stream_email_engagement",
        "stream_app_views",
        "stream_open_conversions",
        "stream_scoring_eligibility",
    ],
)
def test_small_batch_shuffles_only_matching_lookup_rows(spark, landing, tmp_path, name):
    day, user_ids = "2025-07-01", range(5000)
    landing.deliver("users", [(user, day) for user in user_ids])
    landing.deliver("contacts", [(f"c{user}", str(user)) for user in user_ids])
    landing.deliver("devices", [(user, f"d{user}") for user in user_ids])
    landing.deliver("purchases", [make_purchase(7, tx_id, day) for tx_id in "ab"])
    landing.deliver("app_events", [("d7", day, "view_promo")])
    landing.deliver("email_opens", [("C7", "2025-10-01", "Open")])
    landing.deliver("app_activity", [(format_user_key(7), "2025-10-02")])
    job = getattr(streaming, name)
    with rows_moved(spark) as batch_metrics:
        result_df = job(spark, landing.folder, output=tmp_path / "out")
    with rows_moved(spark) as startup_metrics:
        job(spark, landing.folder, output=tmp_path / "out")
    assert 0 < batch_metrics["shuffled"] - startup_metrics["shuffled"] < 100
    assert sorted_tuples(result_df.select("user_id")) == [(7,)]


def test_conversions_join_across_batch_and_month_boundaries(spark, landing, tmp_path):
    def collect_conversions():
        return sorted_tuples(
            streaming.stream_open_conversions(
                spark, landing.folder, output=tmp_path / "out"
            )
        )

    opened_at = datetime(2025, 6, 29, 23)
    landing.deliver("contacts", [("a", "1")])
    landing.deliver(
        "app_activity",
        [(format_user_key(1), opened_at), (format_user_key(1), "2025-07-06 23:00")],
    )
    assert collect_conversions() == []
    landing.deliver(
        "email_opens", [("A", opened_at, "Open"), ("A", "2025-06-22 22:59", "Open")]
    )
    assert collect_conversions() == [(1, opened_at, datetime(2025, 7, 6, 23))]
    landing.deliver("app_activity", [(format_user_key(1), "2025-07-01")])
    assert collect_conversions() == [(1, opened_at, datetime(2025, 7, 1))]


def test_stream_cannot_resume_with_changed_settings(spark, landing, tmp_path):
    streaming.stream_outcome_labels(spark, landing.folder, output=tmp_path / "out")
    changed_settings = DEFAULTS.changed(outcome={"last_day": date(2025, 10, 14)})
    with pytest.raises(ValueError, match="was started with"):
        streaming.stream_outcome_labels(
            spark, landing.folder, changed_settings, output=tmp_path / "out"
        )


def test_stream_fails_when_result_is_ahead_of_checkpoint(spark, landing, tmp_path):
    landing.deliver("points_ledger", [(format_user_key(1), "2025-01-01", 5)])
    StoredTable(spark, tmp_path / "out/result").upsert(
        spark.range(1).toDF("user_id"), ["user_id"], batch=3
    )
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        streaming.stream_points_balance(spark, landing.folder, output=tmp_path / "out")


def test_local_session_defaults_to_one_state_partition_per_core(
    spark, landing, tmp_path
):
    landing.deliver("points_ledger", [(format_user_key(1), "2025-01-01", 5)])
    spark.conf.unset("spark.sql.shuffle.partitions")
    streaming.stream_points_balance(
        build_session(), landing.folder, output=tmp_path / "out"
    )
    assert (
        len(list((tmp_path / "out/checkpoint/state/0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, landing, tmp_path
):
    options = {"output": tmp_path / "out", "pace": Pace(interval="100 milliseconds")}
    stream_thread = threading.Thread(
        target=streaming.stream_points_balance,
        args=(spark, landing.folder),
        kwargs=options,
    )
    stream_thread.start()
    try:
        for version, amount, balance in ((1, 5, 5), (2, -7, -2)):
            staging_path = landing.folder / "draft.parquet"
            pq.write_table(
                arrow_table(
                    "points_ledger", [(format_user_key(1), "2025-01-01", amount)]
                ),
                staging_path,
            )
            staging_path.rename(
                landing.folder / "points_ledger.parquet" / f"{version}.parquet"
            )
            deadline = time.monotonic() + 120
            while StoredTable(spark, tmp_path / "out/result").version < version:
                assert stream_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.1)
            assert sorted_tuples(
                StoredTable(spark, tmp_path / "out/result").read().select("points")
            ) == [(balance,)]
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
