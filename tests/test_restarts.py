"""Jobs that keep tables can be stopped anywhere, restarted and repeated."""

from contextlib import contextmanager
from datetime import date

import pytest

from forecourt import DEFAULTS, Programme, StoredTable, plans
from forecourt.plans.incremental import merge_daily_purchases, upsert_activations
from forecourt.sources import SCHEMAS, Sources, VersionedFolder
from forecourt.sources.schemas import ALL_SCHEMAS
from tests.support import (
    LandingZone,
    assert_same_rows,
    format_user_key,
    make_purchase,
    rows_moved,
    run_job_sql,
    sorted_tuples,
    write_sources,
)
from tests.worked_example import WORKED_EXAMPLE


class Stopped(Exception):
    """Stands in for a run that is killed."""


@contextmanager
def stopped_before(table: str, version: int):
    """Stop the run after a table's files are written but before that version becomes current."""
    commit = VersionedFolder.commit

    def commit_or_stop(folder, record):
        if folder.folder.location.endswith(table) and folder.version + 1 == version:
            raise Stopped
        commit(folder, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(VersionedFolder, "commit", commit_or_stop)
        yield


def test_a_release_refuses_outcomes_that_overlap_the_features(spark, worked_example):
    with pytest.raises(ValueError, match="must start after"):
        plans.publish_model_datasets(
            spark,
            worked_example,
            DEFAULTS.changed(outcome={"first_day": date(2025, 9, 30)}),
        )


def test_a_backfill_builds_only_missing_or_requested_dates(spark, awkward, tmp_path):
    output = tmp_path / "snapshots"
    dates = [date(2001, 1, 31), date(2025, 6, 30), date(2025, 9, 30)]
    with stopped_before("snapshots", 2):
        plans.scoring_snapshot_backfill(
            spark, awkward, output=output, as_of_dates=dates, dates_per_pass=2
        )
    first_pass = StoredTable(spark, output).layout
    assert list(first_pass) == ["2001-01-31", "2025-06-30"]

    rows = plans.scoring_snapshot_backfill(
        spark, awkward, output=output, as_of_dates=dates
    )
    assert sorted_tuples(rows) == [
        row
        for row in sorted_tuples(run_job_sql(awkward, "scoring_snapshot_backfill"))
        if row[0] in dates
    ]
    complete = StoredTable(spark, output).layout
    assert complete["2025-06-30"] == first_pass["2025-06-30"]

    plans.scoring_snapshot_backfill(
        spark, awkward, output=output, as_of_dates=dates[1:2], rebuild=True
    )
    rebuilt = StoredTable(spark, output)
    assert [day for day in complete if rebuilt.layout[day] != complete[day]] == [
        "2025-06-30"
    ]
    assert sorted_tuples(rebuilt.read()) == sorted_tuples(rows)

    with pytest.raises(ValueError, match="other settings"):
        plans.scoring_snapshot_backfill(
            spark, awkward, DEFAULTS.changed(rules={"peak_hours": [1]}), output=output
        )


def test_a_stopped_refresh_leaves_last_week_and_a_repeated_one_changes_nothing(
    spark, awkward, tmp_path
):
    expected = run_job_sql(awkward, "scoring_set_refresh")
    with stopped_before("scoring_set", 2):
        plans.scoring_set_refresh(spark, awkward, output=tmp_path)
    last_week = (
        StoredTable(spark, tmp_path / "scoring_set")
        .read()
        .select("user_id", "tx_count")
    )
    assert sorted_tuples(last_week) == sorted_tuples(
        expected.select(["user_id", "old_tx_count"]).drop_null()
    )

    for _ in range(2):
        assert_same_rows(
            plans.scoring_set_refresh(spark, awkward, output=tmp_path), expected
        )
        table = StoredTable(spark, tmp_path / "scoring_set")
        assert table.version == 2
        assert_same_rows(table.read(), run_job_sql(awkward, "scoring_set"))

    earlier = DEFAULTS.changed(scoring={"as_of": date(2025, 9, 1)})
    with pytest.raises(ValueError, match="already as of 2025-09-30"):
        plans.scoring_set_refresh(spark, awkward, earlier, output=tmp_path)

    later = DEFAULTS.changed(scoring={"as_of": date(2025, 10, 7)})
    with stopped_before("scoring_set", 3):
        plans.scoring_set_refresh(spark, awkward, later, output=tmp_path)
    assert_same_rows(
        plans.scoring_set_refresh(spark, awkward, output=tmp_path), expected
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (plans.first_activation_upsert, "activations"),
        (plans.daily_purchase_merge, "totals"),
        (plans.daily_purchase_merge, "seen_ids"),
    ],
)
def test_batches_resume_after_a_stop_and_are_never_applied_twice(
    spark, awkward, tmp_path, job, table
):
    with stopped_before(table, 3):
        job(spark, awkward, output=tmp_path)
    for _ in range(2):
        assert_same_rows(
            job(spark, awkward, output=tmp_path), run_job_sql(awkward, job.__name__)
        )
        assert StoredTable(spark, tmp_path / table).version == 4
    with pytest.raises(ValueError, match="was started with"):
        job(spark, awkward, output=tmp_path, borders=[date(2025, 2, 1)])


def test_a_growing_feed_is_followed_one_border_at_a_time(spark, tmp_path):
    feed = [
        (format_user_key(1), "2025-03-05", "2025-03-06"),
        (format_user_key(1), "2025-01-05", "2025-03-07"),
    ]

    def run(border):
        folder = write_sources(tmp_path / str(border), app_activity=feed)
        return sorted_tuples(
            plans.first_activation_upsert(
                spark, folder, output=tmp_path, borders=[border], hold_rest=True
            )
        )

    assert run(date(2025, 3, 7)) == [(1, date(2025, 3, 5), 1, 1)]
    feed.append((format_user_key(2), "2025-03-06", "2025-03-07 03:00"))
    assert run(date(2025, 3, 8)) == [
        (1, date(2025, 1, 5), 1, 2),
        (2, date(2025, 3, 6), 2, 2),
    ]


@pytest.mark.parametrize("hold_rest", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "batch_columns"),
    [
        (
            plans.first_activation_upsert,
            "app_activity",
            ["inserted_batch", "updated_batch"],
        ),
        (plans.daily_purchase_merge, "purchases", ["last_batch"]),
    ],
)
def test_rows_that_arrive_after_a_run_count_however_they_are_stamped(
    spark, tmp_path, job, table, batch_columns, hold_rest
):
    def deliver(*facts):
        made = {
            "app_activity": [
                (format_user_key(user), day, loaded) for user, day, loaded in facts
            ],
            "purchases": [
                make_purchase(user, "t", day, loaded_at=loaded)
                for user, day, loaded in facts
            ],
        }
        landing.deliver(table, made[table])
        return job(
            spark,
            landing.folder,
            output=tmp_path / "out",
            borders=[date(2025, 11, 1)],
            hold_rest=hold_rest,
        )

    landing = LandingZone(tmp_path / "in")
    for name in ALL_SCHEMAS:
        landing.deliver(name, [])
    deliver((1, "2025-10-03", "2025-10-04"), *[(9, "2024-01-01", "2024-01-02")] * 5000)
    with rows_moved(spark) as moved:
        result = deliver(
            (1, "2025-02-01", "2025-02-02"),
            (1, "2025-10-03", "2025-10-04"),
            (2, "2025-10-05", None),
        )
    assert 0 < moved["scanned"] < 100
    assert_same_rows(
        result.drop(*batch_columns),
        run_job_sql(landing.folder, job.__name__).drop_columns(batch_columns),
    )


def test_a_rewritten_source_is_compared_row_by_row_and_may_only_grow(spark, tmp_path):
    def run(*rows):
        folder = write_sources(tmp_path / "in", purchases=rows)
        return sorted_tuples(
            plans.daily_purchase_merge(
                spark, folder, output=tmp_path, borders=[]
            ).select("purchase_rows")
        )

    bought = make_purchase(1, "a", "2025-01-05")
    assert run(bought) == [(1,)]
    assert run(bought, bought, bought) == [(3,)]
    with pytest.raises(ValueError, match="lost rows"):
        run(bought)


def test_stored_datasets_are_built_again_when_their_source_has_changed(spark, tmp_path):
    def counts(source):
        dates = [DEFAULTS.scoring.as_of]
        plans.scoring_set_refresh(spark, source, output=tmp_path / "refresh")
        plans.publish_model_datasets(spark, source, output=tmp_path / "release")
        results = [
            plans.scoring_snapshot_backfill(
                spark, source, output=tmp_path / "snapshots", as_of_dates=dates
            ),
            StoredTable(spark, tmp_path / "refresh/scoring_set").read(),
            plans.read_release(spark, tmp_path / "release")["scoring_set"],
        ]
        return {
            count
            for rows in results
            for (count,) in sorted_tuples(rows.select("tx_count"))
        }

    def grown(*tx_ids):
        late = [make_purchase(4, tx_id, "2025-09-01") for tx_id in tx_ids]
        return write_sources(
            tmp_path / "in",
            **WORKED_EXAMPLE | {"purchases": [*WORKED_EXAMPLE["purchases"], *late]},
        )

    def as_frames(folder):
        return {name: Sources(spark, folder)[name] for name in SCHEMAS}

    assert counts(grown()) == {2}
    assert counts(grown("x")) == {3}
    assert counts(as_frames(grown("x", "y"))) == {4}
    assert counts(as_frames(grown("x", "y", "z"))) == {5}


def test_a_late_purchase_rewrites_only_its_month(spark, tmp_path):
    def apply(number, *rows):
        batch = Programme(
            spark, write_sources(tmp_path / str(number), purchases=rows)
        ).purchases
        merge_daily_purchases(tmp_path, batch, number)
        return StoredTable(spark, tmp_path / "totals")

    before = apply(
        1, make_purchase(1, "a", "2025-01-05"), make_purchase(1, "b", "2025-02-05")
    )
    after = apply(
        2, make_purchase(1, "a", "2025-01-05"), make_purchase(1, "c", "2025-01-05")
    )
    assert [
        month for month in before.layout if before.layout[month] != after.layout[month]
    ] == ["2025-01"]
    totals = after.read().select(
        "tx_month", "purchase_rows", "tx_count", "spend", "last_batch"
    )
    assert sorted_tuples(totals) == [("2025-01", 3, 2, 30, 2), ("2025-02", 1, 1, 10, 1)]
    with pytest.raises(ValueError, match="batch 4 cannot follow batch 2"):
        apply(4)


def test_a_late_activity_moves_its_user_to_an_earlier_month(spark, tmp_path):
    batches = [
        [(format_user_key(1), "2025-03-05"), (format_user_key(2), "2025-04-05")],
        [],
        [(format_user_key(1), "2025-01-05"), (format_user_key(2), "2025-04-05")],
    ]
    for number, rows in enumerate(batches, start=1):
        batch = Programme(
            spark, write_sources(tmp_path / str(number), app_activity=rows)
        ).activity
        upsert_activations(tmp_path, batch, number)
    table = StoredTable(spark, tmp_path / "activations")
    assert sorted_tuples(table.read().drop("month")) == [
        (1, date(2025, 1, 5), 1, 3),
        (2, date(2025, 4, 5), 1, 1),
    ]
    assert (
        table.layout["2025-04"]
        == StoredTable(spark, tmp_path / "activations", version=1).layout["2025-04"]
    )


def test_a_second_purchase_load_stores_no_row_again(spark, tmp_path):
    day = "2025-03-01"
    faulty = [
        make_purchase(None, "a", day),
        make_purchase("GUEST", "b", day),
        make_purchase(1, "c", None),
    ]
    usable = [
        make_purchase(1, None, day, amount=None),
        make_purchase(2, "e", "2025-04-01", merchant="SHOP_A"),
    ]
    folder = write_sources(
        tmp_path / "in",
        purchases=[*faulty, *usable, make_purchase(1, "f", day, channel=None)],
    )
    for _ in range(2):
        plans.validated_purchase_load(spark, folder, output=tmp_path)
    checked = StoredTable(spark, tmp_path / "purchases")
    quarantine = StoredTable(spark, tmp_path / "quarantine").read()
    assert list(checked.layout) == ["2025-03", "2025-04"]
    assert sorted_tuples(checked.read().select("user_id", "category")) == [
        (1, "fuel"),
        (2, "store"),
    ]
    assert quarantine.columns == [*SCHEMAS["purchases"].names, "status"]
    reasons = dict(sorted_tuples(quarantine.select("tx_id", "status")))
    assert reasons == {"a": "no_user_key", "b": "bad_user_key", "c": "no_date"}


def test_a_purchase_load_reads_its_source_once_and_keeps_only_loaded_rows(
    spark, tmp_path
):
    day = "2025-03-01"
    rows = [make_purchase(1, "a", day)] * 1000 + [
        make_purchase("GUEST", "b", day),
        make_purchase(1, "c", day, merchant="OTHER"),
    ]
    folder = write_sources(tmp_path / "in", purchases=rows)
    with rows_moved(spark) as moved:
        totals = plans.validated_purchase_load(spark, folder, output=tmp_path)
    assert len(rows) <= moved["scanned"] < len(rows) + 20
    assert sorted_tuples(totals.select("status", "row_count")) == [
        ("bad_user_key", 1),
        ("loaded", 1000),
        ("out_of_scope", 1),
    ]
    on_disk = spark.read.parquet(
        str(tmp_path / "purchases" / "data"), recursiveFileLookup=True
    )
    assert sorted_tuples(on_disk.groupBy("tx_id").count()) == [("a", 1000)]


def test_a_purchase_load_that_cannot_quarantine_leaves_the_earlier_rows(
    spark, tmp_path
):
    def load(user):
        folder = write_sources(
            tmp_path / f"in{user}", purchases=[make_purchase(user, "a", "2025-03-01")]
        )
        plans.validated_purchase_load(spark, folder, output=tmp_path)

    load(1)
    with stopped_before("quarantine", 2):
        load(2)
    assert sorted_tuples(
        StoredTable(spark, tmp_path / "purchases").read().select("user_id")
    ) == [(1,)]
