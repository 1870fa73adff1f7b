"""Command-line interface: one subcommand per function in `jobs`, plus `query` for the catalog."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from isotherm import jobs
from isotherm.catalog import QUERIES, get_public_functions
from isotherm.session import build_session
from isotherm.sources.dataset import TABLE_SETTINGS_PREFIX
from isotherm.streaming.runtime import Schedule

# Keyword arguments for `add_argument`, keyed by job parameter name.
_OPTIONS = {
    "topic": {
        "help": "kafka://host:port[/name] or a folder; source options follow as ?a=1&b=2"
    },
    "responses": {"help": "Parquet table of the weather service's responses"},
    "cities": {"help": "Parquet table with the poll list"},
    "files": {"help": "folder of loose JSON files"},
    "landing": {"help": "folder of the raw, archive and quarantine areas"},
    "silver": {"help": "folder of the stream's silver table"},
    "batch_silver": {"help": "folder of the batch path's silver table"},
    "quarantine": {"help": "folder for the rows that fail the quality rules"},
    "gold": {"help": "folder of hourly gold"},
    "daily_gold": {"help": "folder of daily gold"},
    "reports": {"help": "folder of the report's snapshots and its latest copy"},
    "model": {"help": "folder of the stored forecast models"},
    "table": {"help": "folder of a Parquet table that is partitioned by time"},
    "data": {
        "help": f"folder with NAME.parquet for each table not set as {TABLE_SETTINGS_PREFIX}NAME",
        "default": ".",
    },
    "output": {"help": "folder to write the result to"},
    "checkpoint": {
        "help": "folder in which this stream, and no other, saves its progress"
    },
    "run_time": {
        "help": "time of the scheduled run, so that a retry stores the same as the first attempt",
        "type": datetime.fromisoformat,
    },
    "incremental": {
        "help": "rebuild only the dates that new rows touch",
        "action": "store_true",
    },
    "repair": {
        "help": "convert Kelvin and blank other impossible values",
        "action": "store_true",
    },
    "days": {"help": "days of observations to keep", "type": int, "default": 14},
    "grace": {
        "help": "seconds to wait for records out of order",
        "type": int,
        "default": 900,
    },
    "flat": {"help": "give silver no folder per city", "action": "store_true"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "NAME",
    },
}


def query(
    spark: SparkSession, name: str, data: str = ".", output: str | None = None
) -> None:
    """Run a query on a dataset; write its result to a new folder, or show its first rows."""
    result_df = QUERIES[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommand options and help from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="isotherm", description="A weather lakehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**get_public_functions(jobs), "query": query}.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(name), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected in `args`."""
    options = vars(args).copy()
    if "every" in options:
        options["schedule"] = Schedule(options["checkpoint"], options["every"])
    args.job(
        spark,
        **{param.name: options[param.name] for param in _get_job_parameters(args.job)},
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    app_name = f"isotherm {_to_kebab_case(args.job.__name__)}"
    with build_session(app_name, settings=dict(args.conf)) as spark:
        run(spark, args)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for param in _get_job_parameters(job):
        if param.name == "schedule":
            _add_schedule_options(subparser)
        else:
            required = param.default is param.empty
            option = f"--{_to_kebab_case(param.name)}"
            subparser.add_argument(option, required=required, **_OPTIONS[param.name])


def _add_schedule_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("--checkpoint", required=True, **_OPTIONS["checkpoint"])
    trigger_group = subparser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=Schedule.every,
        help="time between batches (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="take what is there now, and stop",
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the parameters of `job`, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
