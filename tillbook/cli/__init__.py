"""Command-line interface with one subcommand per schedulable job.

Each command is a function that takes the SparkSession and its parsed arguments. Its docstring is used as help text.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.cli import figures, housekeeping, reports, sales, streams
from tillbook.cli.arguments import ARGUMENTS, add_arguments
from tillbook.plans.landing import DownloadsFailed
from tillbook.queries.registry import all_queries, summary
from tillbook.session import build_session
from tillbook.storage.scratch import temporary_copies

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands. Parsing stores the selected job's handler in ``run``."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler in (
        *sales.COMMANDS,
        *figures.COMMANDS,
        *streams.COMMANDS,
        *housekeeping.COMMANDS,
        *reports.COMMANDS,
    ):
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=summary(handler),
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        add_arguments(subparser, handler)
    subparsers.add_parser("list", help="List the queries.")
    subparsers.add_parser(
        "describe", help="Explain what a query returns."
    ).add_argument("name", **ARGUMENTS["name"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(build_parser().parse_args(argv))
    match arguments.pop("command"):
        case "list":
            for name, query in all_queries().items():
                print(f"{name:32}{summary(query)}")
        case "describe":
            print(inspect.getdoc(all_queries()[arguments["name"]]))
        case command:
            return _run_job(command, **arguments)
    return 0


def _run_job(command: str, run, **arguments) -> int:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillbook {command}")
    try:
        with temporary_copies(spark):
            run(spark, **arguments)
    except DownloadsFailed as error:
        log.error("%s", error)
        return 1
    return 0
