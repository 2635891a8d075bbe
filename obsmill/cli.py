"""CLI that exposes each job as a subcommand and its keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from obsmill.plans import catalogue
from obsmill.plans.inputs import STAGE_NAMES
from obsmill.session import session_builder

Jobs = Mapping[str, Callable[..., DataFrame]]


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "help": "where the job keeps its tables between runs",
    },
    "subscription": {
        "metavar": "PATTERNS",
        "help": "comma-separated MQTT topic filters",
    },
    "clock": {"type": utc_time, "metavar": "TIME", "help": "the time to use as now"},
    "train_before": {
        "type": utc_time,
        "metavar": "TIME",
        "help": "the end of the training data",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute', say",
    },
    "live_mirrors": {
        "action": "store_true",
        "help": "download over HTTP, not from recordings",
    },
    "any_template": {
        "action": "store_true",
        "help": "decode older and compressed reports too",
    },
    "latitude_first": {
        "action": "store_true",
        "help": "take the first coordinate as latitude",
    },
    "jdbc_url": {
        "metavar": "URL",
        "help": "the database to fill, instead of an embedded one",
    },
    "servers": {
        "metavar": "HOSTS",
        "help": "keep the logs in Kafka, on these bootstrap servers",
    },
    "stage": {"choices": STAGE_NAMES, "help": "the stage to run"},
    "input_log": {"metavar": "LOG", "help": "the path or topic to read"},
    "output_log": {"metavar": "LOG", "help": "the path or topic for accepted records"},
    "error_log": {
        "metavar": "LOG",
        "help": "the path or topic for dead letters; may be shared",
    },
    "batch_size": {
        "type": int,
        "metavar": "RECORDS",
        "help": "the most records in one batch",
    },
    "end_of_input": {
        "action": "store_true",
        "help": "close the sessions that are still open",
    },
    "compact": {
        "action": "store_true",
        "help": "rewrite the table without withdrawn rows",
    },
    "database": {"metavar": "NAME", "help": "the database of the warehouse's tables"},
    "sql": {"metavar": "QUERY", "help": "the query to answer"},
    "grace": {
        "type": minutes,
        "metavar": "MINUTES",
        "help": "how long a write may be silent",
    },
    "export_id": {
        "metavar": "NAME",
        "help": "give the same name again to resume an export",
    },
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="obsmill", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or catalogue.discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **OPTIONS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one of `jobs` (the weather feed jobs by default) and save or preview its result."""
    jobs = jobs or catalogue.discover_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    name = args.pop("job")
    save_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("obsmill").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"obsmill {name}").getOrCreate()
    )
    result_df = jobs[name](spark, **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=48)
