"""Test running corpus jobs from the command line."""

import pyarrow.parquet as pq

from forecourt.llm.__main__ import main
from tests.llm.support import run_job_sql
from tests.support import assert_same_rows, sample_tables_path


def test_save_option_writes_job_output(spark, tmp_path):
    source_dir = sample_tables_path("sf0.001")
    main(["archive_pages", "--source", source_dir, "--save", str(tmp_path)])
    assert_same_rows(pq.read_table(tmp_path), run_job_sql(source_dir, "archive_pages"))
