"""Runs a corpus job from the command line: ``python -m forecourt.llm <job> --source <folder> --save <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from forecourt.llm import jobs
from forecourt.runtime import build_session
from forecourt.sources import export

JOBS = (
    jobs.near_duplicate_report,
    jobs.contamination_report,
    jobs.quality_report,
    jobs.toxicity_report,
    jobs.likelihood_report,
    jobs.scrubbed_documents,
    jobs.packed_documents,
    jobs.archive_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its output as plain Parquet."""
    parser = argparse.ArgumentParser(
        "forecourt.llm", description=inspect.getdoc(jobs).replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument("--save", required=True, help="folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_name = args.job.__name__
    export(
        args.job(build_session(f"forecourt {job_name}"), args.source),
        args.save,
        job=job_name,
    )


if __name__ == "__main__":
    main()
