"""The command line: one subcommand per job, for a scheduler to call.

A job exits with 0 if everything succeeded, and with 1 if any table or run failed.
"""

import argparse
import logging
from collections.abc import Sequence

from lakeferry.cli import database, service, upkeep
from lakeferry.session import build_session
from lakeferry.sinks.scratch import temporary_scratch


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    parser = argparse.ArgumentParser(prog="lakeferry", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for module in (database, upkeep, service):
        module.add_jobs(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        succeeded = options.job(spark, options)
    return 0 if succeeded else 1
