"""Tests that StoredTable writes are atomic and non-destructive."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt import StoredTable
from forecourt.runtime import literal_frame
from forecourt.sources.stored import MAX_SEGMENTS
from tests.support import sorted_tuples


def rows(spark, *values):
    return literal_frame(spark, values, "name string, value int")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(rows(spark, ("a", 1)), step=1)
    with pytest.raises(PySparkException):
        StoredTable(spark, tmp_path).replace(
            spark.range(5).filter("assert_true(id < 3) IS NULL"), step=2
        )
    table = StoredTable(spark, tmp_path)
    assert (sorted_tuples(table.read()), table.notes) == ([("a", 1)], {"step": 1})


def test_replace_preserves_unrelated_files_and_previous_versions(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data/0.txt").write_text("not ours")
    table = StoredTable(spark, tmp_path)
    table.replace(rows(spark, ("a", 1)))
    table.replace(rows(spark))
    assert (tmp_path / "data/0.txt").exists()
    assert (table.read().columns, table.read().count()) == (["name", "value"], 0)
    assert sorted_tuples(StoredTable(spark, tmp_path, version=1).read()) == [("a", 1)]
    assert [Path(path).name[:8] for path in table.superseded()] == ["00000001"]


def test_overwrites_clears_and_appends_to_individual_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="name")
    table.replace(rows(spark, ("a", 1), ("b", 2), ("c/d=e", 3)))
    table.replace_partitions(rows(spark, ("a", 10)), ["a", "b"])
    table.append(rows(spark, ("a", 11)))
    reopened = StoredTable(spark, tmp_path)
    assert sorted_tuples(reopened.read()) == [("a", 10), ("a", 11), ("c/d=e", 3)]
    assert sorted_tuples(reopened.read(["b", "c/d=e", "unknown"])) == [("c/d=e", 3)]


def test_repeated_appends_trigger_partition_compaction(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="name")
    appended_rows = [
        ("quiet", 0),
        *(("busy", value) for value in range(MAX_SEGMENTS + 2)),
    ]
    for row in appended_rows:
        table.append(rows(spark, row))
    assert sorted_tuples(table.read()) == sorted(appended_rows)
    assert {name: len(segments) for name, segments in table.layout.items()} == {
        "quiet": 1,
        "busy": 2,
    }


def test_upserts_match_reference_dict_across_compaction(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for _ in range(MAX_SEGMENTS + 3):
        changes = {
            name: rng.choice([None, 1, 2, 3]) for name in rng.sample("abcdefgh", 3)
        }
        table = StoredTable(spark, tmp_path)
        table.upsert(
            rows(spark, *changes.items()), ["name"], deleted=F.col("value").isNull()
        )
        expected = {
            name: value
            for name, value in (expected | changes).items()
            if value is not None
        }
        assert sorted_tuples(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == MAX_SEGMENTS


def test_small_upserts_are_compacted_without_rewriting_large_base_segment(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path)
    table.upsert(
        spark.range(50_000).selectExpr("string(id) AS name", "int(id) AS value"),
        ["name"],
    )
    (base_segment,) = table.layout[""]
    for i in range(20):
        table.upsert(
            rows(spark, (str(i), None), ("new", i)),
            ["name"],
            deleted=F.col("value").isNull(),
        )
    assert (
        table.layout[""][0] == base_segment
        and len(table.layout[""]) <= MAX_SEGMENTS + 1
    )
    keys_df = literal_frame(spark, [("0",), ("20",), ("new",)], "name string")
    assert sorted_tuples(table.read_keys(keys_df)) == [("20", 20), ("new", 19)]
    assert table.read().count() == 50_000 - 20 + 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.replace(rows(spark, ("first", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(spark, ("second", 2)))
    assert sorted_tuples(StoredTable(spark, tmp_path).read()) == [("first", 1)]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        StoredTable(spark, tmp_path).read()


def test_table_path_rejects_glob_characters_but_allows_spaces(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        StoredTable(spark, tmp_path / "run [1]")
    table = StoredTable(spark, tmp_path / "run 1", partition_by="name")
    table.replace(rows(spark, ("a b", 1)))
    assert sorted_tuples(table.read()) == [("a b", 1)]
