"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.cli import discover_jobs, main
from tests.support import format_user_key, sorted_tuples, write_sources


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_cli_options_override_settings_file(spark, worked_example, tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text("[outcome]\nfirst_day = 2025-03-01\nlast_day = 2025-03-31")
    options = [
        "--source",
        worked_example,
        "--config",
        str(config_path),
        "--last-day",
        "2025-06-01",
    ]
    assert main(["outcome_labels", *options, "--output", str(tmp_path / "out")]) == 0
    assert sorted_tuples(pq.read_table(tmp_path / "out")) == [(1, 1), (2, 1)]


def test_save_option_writes_job_result(spark, worked_example, tmp_path):
    assert (
        main(
            [
                "weekly_outcome_backtest",
                "--source",
                worked_example,
                "--weeks",
                "3",
                "--save",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path).num_rows == 3


@pytest.mark.usefixtures("spark")
def test_validation_failure_prints_error_and_exits_nonzero(tmp_path, capsys):
    folder = write_sources(
        tmp_path,
        app_activity=[("GUEST", "2025-10-02"), (format_user_key(1), "2025-10-02")],
    )
    assert main(["outcome_labels", "--source", folder, "--strict"]) == 1
    assert "malformed user key" in capsys.readouterr().err
