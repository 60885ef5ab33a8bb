"""Command-line interface for listing jobs, loading downloads and running a job."""

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from macropanel.jobs import Job, discover_jobs
from macropanel.plans.landing import land_downloads
from macropanel.session import build_session
from macropanel.storage.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process arguments."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "land":
        directories = args.downloads, args.input
        land_downloads(
            _get_spark_session(), *directories, args.newest_release_only, args.mirror
        )
    else:
        job = jobs[args.job]
        try:
            parameters = dict(_parse_parameter(job, setting) for setting in args.set)
        except ValueError as error:
            parser.error(str(error))
        _run_job(job, args.input, args.output, parameters)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macropanel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")
    land_parser = subparsers.add_parser(
        "land", help="load new and replaced downloads into the input tables"
    )
    land_parser.add_argument(
        "--downloads", required=True, help="folder of downloaded files"
    )
    land_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    land_parser.add_argument(
        "--newest-release-only", action="store_true", help="skip older releases"
    )
    land_parser.add_argument(
        "--mirror", action="store_true", help="withdraw files that have gone"
    )
    run_parser = subparsers.add_parser("run", help="run a job and publish its result")
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder of the published tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job: text, a comma-separated list, or JSON",
    )
    return parser


def _parse_parameter(job: Job, setting: str) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    job_params = dict(inspect.signature(job).parameters)
    for reserved_name in ("spark", "input_dir", "output_dir"):
        job_params.pop(reserved_name, None)
    if name not in job_params:
        raise ValueError(
            f"{job.__name__} has no parameter {name!r}; it has {list(job_params)}"
        )
    if job_params[name].annotation is str:
        return name, raw_value
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, (
            raw_value.split(",")
            if isinstance(job_params[name].default, tuple)
            else raw_value
        )


def _run_job(
    job: Job, input_dir: str, output_dir: str, parameters: dict[str, Any]
) -> None:
    """Run a job. If it takes no ``output_dir``, publish its result under the job's name."""
    spark = _get_spark_session()
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, input_dir, output_dir, **parameters)
    else:
        result_df = Store(spark, output_dir).publish(
            job.__name__, job(spark, input_dir, **parameters)
        )
    result_df.show(truncate=40)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
