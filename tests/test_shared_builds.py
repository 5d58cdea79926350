"""Tests that shared dataset builds reuse source scans and match standalone builds."""

from datetime import date
from functools import partial

import pytest

from forecourt import DEFAULTS, Programme, plans
from forecourt.operators.identity import MalformedKeyError
from forecourt.plans.release import RELEASE_DATASETS
from forecourt.plans.shared import SharedProgramme
from forecourt.runtime import run_in_parallel
from forecourt.sources import export_notes
from tests.support import (
    LARGE_INPUT_OPTIONS,
    assert_same_rows,
    format_user_key,
    make_purchase,
    rows_moved,
    session_options,
    write_sources,
)

LOG_ROWS = 2000


@pytest.fixture
def three_long_logs(tmp_path):
    """Write sources for one training and one scoring user; only the activity, email and view logs are large."""
    purchase_dates = {1: "2024-03-01", 2: "2025-08-01"}
    return write_sources(
        tmp_path / "source",
        users=[(1, "2024-02-01"), (2, "2025-07-01")],
        purchases=[
            make_purchase(user, tx_id, day)
            for user, day in purchase_dates.items()
            for tx_id in "ab"
        ],
        contacts=[("c", "1"), ("c", "2")],
        devices=[(1, "d"), (2, "d")],
        app_activity=[(format_user_key(1), "2025-01-01")] * LOG_ROWS,
        email_sends=[("c", "2024-04-01", "Sent")] * LOG_ROWS,
        app_events=[("d", "2024-04-01", "view_promo")] * LOG_ROWS,
    )


def test_delivery_scans_each_log_once(spark, three_long_logs):
    spark.sql("CREATE DATABASE IF NOT EXISTS built_together")
    with rows_moved(spark) as metrics:
        delivered_df = plans.deliver_model_tables(
            spark, three_long_logs, database="built_together"
        )
    assert 3 * LOG_ROWS <= metrics["scanned"] < 4 * LOG_ROWS
    assert [row.emails_sent for row in delivered_df.collect()] == [LOG_ROWS] * 2


@pytest.mark.parametrize(
    ("as_of", "options"),
    [
        pytest.param(
            date(2025, 6, 30), LARGE_INPUT_OPTIONS, id="users in both sets, some heavy"
        ),
        pytest.param(date(2025, 12, 31), {}, id="a gap between the purchase windows"),
        pytest.param(date(2025, 3, 31), {}, id="scored before the cutoff"),
        pytest.param(DEFAULTS.training.cutoff, {}, id="scored on the cutoff"),
    ],
)
def test_shared_build_matches_standalone_rows_and_key_reports_on_edge_cases(
    spark, awkward, as_of, options
):
    def build_dataset(dataset, programme):
        df, metadata = dataset.checked_rows(programme)
        return df.toArrow(), metadata

    with session_options(spark, options):
        standalone = Programme(
            spark, awkward, DEFAULTS.changed(scoring={"as_of": as_of})
        )
        programmes = (SharedProgramme(standalone), standalone)
        results = run_in_parallel(
            spark,
            [
                partial(build_dataset, dataset, programme)
                for dataset in RELEASE_DATASETS
                for programme in programmes
            ],
        )
    for (rows, metadata), (expected_rows, expected_metadata) in zip(
        results[::2], results[1::2]
    ):
        assert expected_rows.num_rows and any(
            expected_metadata["malformed_keys"].values()
        )
        assert_same_rows(rows, expected_rows)
        assert metadata == expected_metadata


def test_strict_delivery_counts_duplicate_malformed_keys_only_for_affected_datasets(
    spark, tmp_path
):
    guest_activity = [("GUEST", "2025-09-30 23:59")] * 2 + [
        ("GUEST", "2025-10-01"),
        ("GUEST", None),
        (None, "2024-01-01"),
    ]
    source_dir = write_sources(tmp_path / "source", app_activity=guest_activity)
    spark.sql("CREATE DATABASE IF NOT EXISTS built_together")
    with pytest.raises(MalformedKeyError, match="2 in app_activity, such as 'GUEST'"):
        plans.deliver_model_tables(
            spark,
            source_dir,
            database="built_together",
            output=tmp_path / "out",
            strict=True,
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["training_set"]
    assert not any(
        export_notes(spark, tmp_path / "out/training_set")["malformed_keys"].values()
    )
