"""Shared CLI argument definitions and type parsers."""

import argparse
import inspect
from collections.abc import Callable
from datetime import date
from urllib.parse import parse_qsl, urlsplit

from tillbook.queries.registry import all_queries
from tillbook.sinks.catalog import TableName
from tillbook.sources.topics import ParquetTopic, KafkaTopic, Topic
from tillbook.streaming.topic_jobs import TOPIC_JOBS


def table_name(text: str) -> TableName:
    """Parse a ``DATABASE.TABLE`` identifier."""
    database, table = text.split(".")
    return TableName(database, table)


def topic(text: str) -> Topic:
    """Parse ``kafka://SERVERS/NAME?OPTION=VALUE``. Any other value is treated as a directory of topic records."""
    url = urlsplit(text)
    if url.scheme != "kafka":
        return ParquetTopic(text)
    _, topic_name = url.path.split("/")
    return KafkaTopic(url.netloc, topic_name, dict(parse_qsl(url.query)))


# argparse settings, keyed by command parameter name.
ARGUMENTS = {
    "uploads": {"help": "folder of sales CSV files, or a line archive (*.parquet)"},
    "sales": {"help": "Parquet table of typed sales"},
    "processed": {"help": "folder of monthly totals"},
    "warehouse": {"help": "folder for the warehouse's tables"},
    "downloads": {"help": "Parquet table of download attempts"},
    "lake": {"help": "folder under which raw/retail_sales lies"},
    "raw": {"help": "folder of ingest_date=DAY folders, or a line archive (*.parquet)"},
    "archive": {"help": "line archive (*.parquet) of files that were landed earlier"},
    "curated": {"help": "folder of figures by year and month"},
    "tree": {"help": "Parquet table of the series and their parents"},
    "folder": {"help": "Parquet folder that another job writes"},
    "output": {"help": "folder to write to"},
    "state": {"help": "folder in which the job keeps its tables from run to run"},
    "checkpoint": {"help": "folder in which the stream records its progress"},
    "dead_letters": {"metavar": "FOLDER", "help": "keep the rejected messages here"},
    "data_dir": {"help": "folder of Parquet tables"},
    "save": {
        "metavar": "FOLDER",
        "help": "write the result to a new Parquet folder instead of showing its top",
    },
    "database": {"help": "database for the job's table and views"},
    "table": {"type": table_name, "help": "DATABASE.TABLE"},
    "clean": {"type": table_name, "help": "DATABASE.TABLE for the good records"},
    "quarantine": {"type": table_name, "help": "DATABASE.TABLE for the bad records"},
    "topic": {
        "type": topic,
        "help": "kafka://SERVERS/NAME[?OPTION=VALUE&...], or a folder of topic records",
    },
    "ingest_date": {
        "type": date.fromisoformat,
        "help": "take the files of this date (YYYY-MM-DD) only",
    },
    "year": {"type": int, "help": "calendar year"},
    "batch": {
        "type": int,
        "help": "number of this delivery; one that is not above the last is skipped",
    },
    "min_months": {
        "type": int,
        "help": "keep year lines with at least this many values (default: %(default)s)",
    },
    "category": {
        "help": "count all files as this one series, instead of naming each after its file"
    },
    "marts_as_views": {
        "action": "store_true",
        "help": "define the marts as views on staging instead of storing them",
    },
    "dry_run": {"action": "store_true", "help": "report, but write nothing"},
    "start": {
        "choices": ["earliest", "latest"],
        "help": "where to begin the first time (default: %(default)s)",
    },
    "interval": {
        "help": "run for ever with a batch this often, such as '1 minute'; otherwise catch up and end"
    },
    "job": {"choices": list(TOPIC_JOBS), "help": "the table to keep"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "see the command 'list'",
    },
}


def add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an argument for each command parameter after the SparkSession. Parameters with defaults become options."""
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, **ARGUMENTS[parameter.name]
            )
