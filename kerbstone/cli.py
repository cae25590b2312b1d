"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from kerbstone.errors import KerbstoneError
from kerbstone.jobs import Job, discover_jobs
from kerbstone.session import build_session
from kerbstone.storage.target import Target


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    jobs, parser = discover_jobs(), _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:36}{inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in jobs.items()
            )
        )
        return 0

    job = jobs.get(args.job) or parser.error(
        f"there is no job {args.job}; see `kerbstone list`"
    )
    if unknown_settings := sorted(
        dict(args.settings).keys() - list(inspect.signature(job).parameters)[2:]
    ):
        parser.error(f"{args.job} has no setting {', '.join(unknown_settings)}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    try:
        _run(job, args)
    except KerbstoneError as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _run(job: Job, args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    settings = dict(args.settings)
    if "target" in inspect.signature(job).parameters:
        result_df = job(spark, args.source, **{"target": args.target, **settings})
    else:
        result_df = job(spark, args.source, **settings)
        if args.target:
            result_df = Target(spark, args.target).table(args.job).store(result_df)
    result_df.show(args.show, truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "kerbstone", description="Clean, integrate and warehouse municipal registers."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", help="the job's name")
    run_parser.add_argument(
        "source", help="the folder of delivered files or of Parquet tables"
    )
    run_parser.add_argument(
        "--target",
        help="the output folder; by default a new one under spark.checkpoint.dir",
    )
    run_parser.add_argument(
        "--master", help="the Spark master; by default the configured one"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print the first N rows of the result",
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a further argument of the job, such as strict=true",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    """Parse a `NAME=VALUE` pair, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
