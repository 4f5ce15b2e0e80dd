"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from shopmart.incremental import jobs as incremental
from shopmart.models import jobs as models
from shopmart.plans import jobs as plans
from shopmart.predictions import jobs as predictions
from shopmart.quality import jobs as quality
from shopmart.quality.suite import DataTestsFailed
from shopmart.reports import jobs as reports
from shopmart.reports.adhoc import Request
from shopmart.session import build_session, tune_shuffle_partitions
from shopmart.sources import files
from shopmart.streaming import jobs as streaming

Job = Callable[..., DataFrame]

# Option value parsers, keyed by the type of the parameter's default.
_OPTION_PARSERS = {
    type(None): str,
    date: date.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
    Request: lambda text: Request(**json.loads(text)),
}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a SparkSession and a folder, and returns a DataFrame."""
    return discover_jobs(
        plans, models, quality, incremental, streaming, reports, predictions
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    options = vars(_build_parser(jobs or get_all_jobs()).parse_args(argv))
    job, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "rows")
    )
    spark = build_session(master)
    tune_shuffle_partitions(spark, files.get_total_size(spark, options["folder"]))
    try:
        result = job(spark, **options)
    except DataTestsFailed as error:
        print(error, file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopmart")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="raw tables, or a built warehouse")
        subparser.add_argument(
            "--master", help="the Spark master, unless it is configured"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
        return
    if name == "today":
        default = datetime.now(UTC).date()
    parse_value = _OPTION_PARSERS.get(type(default), type(default))
    parser.add_argument(
        flag, type=parse_value, default=default, help="default: %(default)s"
    )
