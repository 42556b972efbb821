"""Command-line interface. Each job, stream and report is a subcommand with its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from dwellmap import catalog
from dwellmap.feeds.side_files import read_grid, read_prefixes
from dwellmap.session import build_session
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.scratch import scratch_scope
from dwellmap.sources.store import DEFAULT_BUCKETS
from dwellmap.sources.tables import SCHEMAS, stream_table
from dwellmap.sources.text import stream_days
from dwellmap.streaming.runner import StoreSink

USAGE_ERROR = 2


def slot_range(text: str) -> tuple[int, int]:
    """Parse a ``FIRST,LAST`` slot range."""
    first, last = text.split(",")
    return int(first), int(last)


def _date_option(help_text: str) -> dict:
    return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "help": help_text}


_OPTIONS = {
    "inputs": {"nargs": "+", "help": "text files or folders"},
    "history": {
        "nargs": "+",
        "help": "text files or folders with what is carried over",
    },
    "recent": {"nargs": "+", "help": "text files or folders with new usage"},
    "root": {"help": "folder above the yyyy/MM/dd folders"},
    "dictionary": {"help": "file that maps stations to cells"},
    "grid": {"help": "file that maps stations to cells"},
    "prefixes": {"help": "file that maps number prefixes to regions"},
    "regions": {"help": "file that maps number prefixes to regions"},
    "tables_dir": {"help": "folder of Parquet line tables"},
    "table": {
        "choices": list(SCHEMAS),
        "metavar": "TABLE",
        "help": "one of %(choices)s",
    },
    "file": {"help": "text file"},
    "output": {"help": "folder to write"},
    "store": {"help": "folder of the stored tables"},
    "typed_output": {"help": "folder to write the same result to as Parquet"},
    "rejects": {
        "help": "folder to write the rejected lines to, with file, offset and offending value"
    },
    "dictionary_rejects": {
        "help": "folder to write the dictionary's rejected lines to, with their bytes"
    },
    "charset": {
        "help": "charset of the dictionaries and station sheets, such as gbk; by default utf-8"
    },
    "register": {"nargs": "+", "help": "files of the station register"},
    "earlier": {"help": "dictionary in use, of the same origin and cell size"},
    "changes": {
        "help": "folder to write each station's old and new cell to as Parquet"
    },
    "origin": {
        "nargs": 2,
        "metavar": ("LON", "LAT"),
        "help": "corner of cell 0_0, in degrees",
    },
    "cell_size": {
        "nargs": 2,
        "metavar": ("LON", "LAT"),
        "help": "width and height of a cell, in degrees",
    },
    "signal_store": {
        "help": "store of the signal-ingest job, to read in place of the raw log"
    },
    "dwell_store": {"help": "store of the anchor-refresh job"},
    "usage_store": {"help": "store of the usage-upsert job"},
    "old_dictionary": {
        "help": "file that mapped stations to cells when the presence was stored"
    },
    "keep_days": {
        "type": int,
        "help": "days for which a number that is no longer seen is kept",
    },
    "window_days": {"type": int, "help": "days from which a date's anchor is taken"},
    "ranges": {
        "nargs": "+",
        "type": slot_range,
        "metavar": "FIRST,LAST",
        "help": "inclusive slot ranges",
    },
    "separator": {"help": "regular expression between fields"},
    "n_fields": {"type": int, "help": "number of fields in a full line"},
    "keys": {"nargs": "+", "type": int, "help": "positions of the key fields, from 0"},
    "measures": {
        "nargs": "+",
        "type": int,
        "help": "positions of the fields to sum, from 0",
    },
    "fragment": {
        "action": "store_true",
        "help": "end each object with a comma and CRLF",
    },
    "hash_first": {
        "action": "store_true",
        "help": "faster where a key has hundreds of similar lines",
    },
    "first_day": _date_option("first day to include"),
    "last_day": _date_option("last day to include"),
    "as_of": _date_option("day up to which recency is counted"),
    "cutoff": _date_option("first day that the model must not learn from"),
    "runs": {
        "type": int,
        "help": "number of commits in which to take the daily folders",
    },
    "buckets": {"type": int, "help": "hash partitions of a new store"},
    "k": {"type": int, "help": "number of rows or clusters"},
    "num_files": {"type": int, "help": "most files to write"},
    "fraction": {"type": float, "help": "share of subscribers to draw"},
    "seed": {"type": int, "help": "seed of the random choices"},
    "max_gap": {"type": int, "help": "longest silence inside a session, in seconds"},
    "max_delay": {
        "type": int,
        "help": "longest time from a signal to its landing, in seconds",
    },
    "alert_percent": {
        "type": int,
        "help": "percentage of rejected lines above which to alert",
    },
    **{table: {"help": "folder in which the feed's files land"} for table in SCHEMAS},
}

_LOOKUP_READERS = {"grid": read_grid, "regions": read_prefixes}


def _run_job(spark: SparkSession, function: Callable, **options) -> None:
    with scratch_scope(spark):
        print(json.dumps(function(spark, **options)))


def _run_report(
    spark: SparkSession, function: Callable, save: str | None, **options
) -> None:
    result = function(spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=False)


def _run_stream(
    spark: SparkSession,
    function: Callable,
    parquet: bool,
    files_per_batch: int,
    charset: str,
    **options,
) -> None:
    sink = StoreSink(
        options.pop("store"), options.pop("interval"), options.pop("buckets")
    )
    for name, path in options.items():
        if name in _LOOKUP_READERS:
            options[name] = _LOOKUP_READERS[name](spark, path, charset=charset).table
        elif name in SCHEMAS and parquet:
            options[name] = stream_table(spark, path, name, files_per_batch)
        elif name in SCHEMAS:
            options[name] = stream_days(spark, path, files_per_batch)
    function(sink=sink, **options).awaitTermination()


def _add_commands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable], runner: Callable
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each function, with an option for each of its parameters."""
    subcommands = parser.add_subparsers(required=True, metavar="NAME")
    commands = []
    for name, function in functions.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subcommands.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        command.set_defaults(run=runner, function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in ("spark", "sink"):
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[parameter.name],
                )
        commands.append(command)
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``dwellmap job|stream|report NAME OPTIONS``."""
    parser = argparse.ArgumentParser(
        prog="dwellmap", description="Location and usage analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_commands(
        subparsers.add_parser("job", help="run a batch job on files"),
        catalog.jobs(),
        _run_job,
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep stored tables current as files land"
    )
    for command in _add_commands(stream_parser, catalog.get_streams(), _run_stream):
        command.add_argument("--store", required=True, **_OPTIONS["store"])
        command.add_argument(
            "--buckets", default=DEFAULT_BUCKETS, **_OPTIONS["buckets"]
        )
        command.add_argument("--charset", default=UTF8, **_OPTIONS["charset"])
        command.add_argument(
            "--interval", help='keep running, with a batch every "5 minutes" or so'
        )
        command.add_argument(
            "--files-per-batch", type=int, default=1000, help="most files in one batch"
        )
        command.add_argument(
            "--parquet", action="store_true", help="follow line tables, not daily text"
        )

    report_parser = subparsers.add_parser(
        "report", help="compute a report or model from line tables"
    )
    for command in _add_commands(report_parser, catalog.reports(), _run_report):
        command.add_argument(
            "--save", help="write the result to this new Parquet folder, not the screen"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    runner = options.pop("run")
    try:
        runner(build_session(f"dwellmap {options['function'].__name__}"), **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"dwellmap: {error}", file=sys.stderr)
        return USAGE_ERROR
    return 0
