"""Tests that jobs reading source tables directly respect the table name mapping."""

import pyarrow.parquet as pq
import pytest

from forecourt import DEFAULTS, audits, insights, plans
from forecourt.sources import SCHEMAS
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        plans.normalize_user_keys,
        audits.source_quality_report,
        insights.approx_heavy_keys,
    ],
)
def test_renamed_tables_produce_same_rows(spark, worked_example, tmp_path, job):
    for table in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{worked_example}/{table}.parquet"),
            tmp_path / f"our_{table}.parquet",
        )
    settings = DEFAULTS.changed(
        names={"tables": {table: f"our_{table}" for table in SCHEMAS}}
    )
    assert_same_rows(job(spark, tmp_path, settings), job(spark, worked_example))
