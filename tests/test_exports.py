"""Tests for exports: plain Parquet output, safe overwrites and column mappings for warehouse tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from forecourt import DEFAULTS, plans
from forecourt.sources import SchemaError, export, export_notes
from tests.support import sorted_tuples


def test_export_preserves_unrelated_files_and_archives_previous_export(spark, tmp_path):
    (tmp_path / "read me.txt").write_text("not ours")
    export(spark.range(3), tmp_path, step=1)
    assert sorted_tuples(export(spark.range(1), tmp_path, step=2)) == [(0,)]
    assert (tmp_path / "read me.txt").read_text() == "not ours"
    assert export_notes(spark, tmp_path) == {"step": 2}
    (previous_export,) = (tmp_path / "_replaced").iterdir()
    assert pq.read_table(previous_export).num_rows == 3


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export(spark.range(1), tmp_path)
    with pytest.raises(PySparkException):
        export(spark.range(5).filter("assert_true(id < 3) IS NULL"), tmp_path)
    assert sorted_tuples(pq.read_table(tmp_path)) == [(0,)]


def test_export_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("not_an_export")
    with pytest.raises(ValueError, match="not an earlier export"):
        export(spark.range(1), tmp_path, "not_an_export")
    assert spark.table("not_an_export").count() == 2


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"devices": {"device_id": "handset"}}, "device_id is missing"),
        ({"purchases": {"tx_date": "tx_id"}}, "tx_date is string, not date"),
        ({"purchases": {"tx_id": "amount"}}, "tx_id is decimal"),
        ({"users": {"nickname": "user_id"}}, "no column nickname"),
    ],
)
def test_invalid_column_mapping_fails_before_writing(
    spark, worked_example, tmp_path, columns, message
):
    settings = DEFAULTS.changed(names={"columns": columns})
    with pytest.raises(SchemaError, match=message):
        plans.deliver_model_tables(
            spark, worked_example, settings, database="default", output=tmp_path
        )
    assert not list(tmp_path.iterdir())
