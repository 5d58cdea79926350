"""Runs any job from the command line: ``python -m forecourt <job> --source <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from forecourt import audits, insights, models, plans, streaming
from forecourt.config import DEFAULTS, Settings
from forecourt.runtime import build_session
from forecourt.sources import export

Job = Callable[..., DataFrame | None]

# Settings sections that change between runs, so they are exposed as CLI options.
_PERIODS = ("training", "scoring", "outcome")


def positive_int(text: str) -> int:
    """Parse a positive integer. All integer options are counts."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


# Keyword arguments for ``add_argument``, keyed by the target parameter's type annotation.
_OPTION_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "str": {},
    "int": {"type": positive_int, "metavar": "N"},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "Sequence[int]": {"type": positive_int, "nargs": "+", "metavar": "N"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+", "metavar": "DATE"},
}

# Help text for shared options. Job-specific options are documented in the job's docstring.
_OPTION_HELP = {
    "output": "folder for what the job stores",
    "table": "also name the stored rows as this table in the catalog",
    "database": "catalog database that gets the tables",
    "strict": "fail on malformed user keys instead of reporting them",
    "rebuild": "build again what is already stored",
    "files_per_batch": "most new files that one micro-batch takes",
    "interval": "keep running and look for new files this often, as in '5 minutes'",
}


def discover_jobs() -> dict[str, Job]:
    """Return all public functions that take a session and a source, keyed by name."""
    packages = (plans, audits, insights, models, streaming)
    exports = {
        name: getattr(package, name) for package in packages for name in package.__all__
    }
    return {
        name: job
        for name, job in exports.items()
        if "source" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show or save its result. Return exit status 1 for invalid settings, schemas or keys."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = discover_jobs()[options["job"]]
    try:
        settings = _build_settings(options)
        spark = build_session(f"forecourt {options['job']}")
        result = job(
            spark, options["source"], settings, **_build_job_arguments(job, options)
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"forecourt: {error}", file=sys.stderr)
        return 1
    if result is not None and "save" in options:
        export(result, options["save"], job=options["job"])
    elif result is not None:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Point-in-time customer features on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
            allow_abbrev=False,
        )
        command.add_argument(
            "--source",
            required=True,
            help="folder of <table>.parquet, or catalog:<database>",
        )
        command.add_argument(
            "--config",
            type=Path,
            help="TOML file with code lists, feature rules and dates",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows as Parquet, not show some",
        )
        for parameter in _get_keyword_only_parameters(job):
            if parameter.name == "pace":
                for setting in fields(streaming.Pace):
                    _add_option(
                        command.add_argument,
                        setting.name,
                        setting.type,
                        setting.default,
                    )
            else:
                _add_option(
                    command.add_argument,
                    parameter.name,
                    parameter.annotation,
                    parameter.default,
                )
        for section in _PERIODS:
            group = command.add_argument_group(f"{section} period")
            period = getattr(DEFAULTS, section)
            for setting in fields(period):
                _add_option(
                    group.add_argument,
                    setting.name,
                    setting.type,
                    getattr(period, setting.name),
                )
    return parser


def _add_option(
    add_argument: Callable[..., object], name: str, annotation: str, default: object
) -> None:
    option_kwargs = _OPTION_KWARGS_BY_TYPE.get(annotation.removesuffix(" | None"))
    if option_kwargs is None:
        return
    required = default is inspect.Parameter.empty
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    help_text = (
        _OPTION_HELP.get(name)
        if required or not default
        else f"default: {display_default}"
    )
    add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        help=help_text,
        **option_kwargs,
    )


def _get_keyword_only_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _given(options: dict[str, Any], config: object) -> dict[str, Any]:
    return {
        setting.name: options[setting.name]
        for setting in fields(config)
        if setting.name in options
    }


def _build_settings(options: dict[str, Any]) -> Settings:
    settings = (
        Settings.from_toml(options["config"].read_text(encoding="utf-8"))
        if "config" in options
        else DEFAULTS
    )
    return settings.changed(
        **{section: _given(options, getattr(settings, section)) for section in _PERIODS}
    )


def _build_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    available = {**options, "pace": streaming.Pace(**_given(options, streaming.Pace))}
    return {
        param.name: available[param.name]
        for param in _get_keyword_only_parameters(job)
        if param.name in available
    }
