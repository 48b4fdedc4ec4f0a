"""Argument parsing and output helpers shared by the subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession

from lakeferry.parallel import Outcomes

# Runs a job and returns whether it fully succeeded.
Job = Callable[[SparkSession, Namespace], bool]

_LOCATIONS = {
    "lake": "root of the lake, with one folder per source table",
    "warehouse": "root of the raw tables and their load history",
    "checkpoint": "folder in which the stream keeps its progress",
    "store": "root of the entity tables and their error output",
    "schemas": "Parquet table of entity, column_name and data_type",
}


def add_job_subcommand(subparsers, job: Job, *path_options: str) -> ArgumentParser:
    """Add a subcommand with required `path_options`, using the name and docstring of `job`."""
    parser = subparsers.add_parser(
        job.__name__, help=job.__doc__, description=job.__doc__
    )
    parser.set_defaults(job=job)
    for name in path_options:
        parser.add_argument(
            f"--{name}", required=True, metavar="PATH", help=_LOCATIONS[name]
        )
    return parser


def add_deny_list_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--deny", nargs="*", default=[], help="lake folders to leave out"
    )


def add_interval_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=seconds,
        metavar="SECONDS",
        help="keep running and look for input at this interval (default: catch up and stop)",
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def print_report(report_df: DataFrame) -> list[Row]:
    """Collect, print and return a report that has one row per table or run."""
    rows = sorted(report_df.collect(), key=str)
    for row in rows:
        print(*(f"{name}={value}" for name, value in row.asDict().items()))
    return rows


def print_outcomes(results: Outcomes) -> bool:
    """Print the result for each table, and return whether all succeeded."""
    for name, result in results.succeeded.items():
        print(f"{name}: {'done' if result is None else result}")
    for name, error in results.failed.items():
        print(f"{name}: failed with {type(error).__name__}")
    return not results.failed
