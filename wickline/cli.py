"""CLI that exposes each job in ``wickline.plans`` as a subcommand, with parameters as options."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wickline.models.forecaster import NoTrainingRows
from wickline.models.store import ModelUnavailable
from wickline.plans import (
    collector,
    features,
    forecasts,
    history,
    ingest,
    market,
    results,
    streams,
    training,
)
from wickline.session import build_session
from wickline.sources.topic import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from wickline.storage.files import Location
from wickline.streaming.replay import ArchiveChanged

Job = Callable[..., DataFrame]

JOB_MODULES = (
    collector,
    ingest,
    history,
    market,
    features,
    results,
    training,
    forecasts,
    streams,
)
KAFKA_SCHEME = "kafka://"

_EXPECTED_FAILURES = (
    ArchiveChanged,
    collector.InvalidRun,
    ModelUnavailable,
    NoTrainingRows,
)


def jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://SERVERS/NAME``, or a folder topic for any other path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(Location(spark, address))
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, name or DEFAULT_TOPIC)


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    required = default is inspect.Parameter.empty
    if is_dataclass(type_hint):
        for field in fields(type_hint):
            _add_option(parser, field.name, type(field.default), field.default)
    elif type_hint is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(type_hint) is Sequence:
        parser.add_argument(flag, nargs="+", default=default)
    elif Topic in (type_hint, *get_args(type_hint)):
        parser.add_argument(
            flag, required=required, help="kafka://SERVERS/NAME or a folder"
        )
    else:
        arg_type, *_ = get_args(type_hint) or [type_hint]
        help_text = None if required or default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=arg_type, default=default, required=required, help=help_text
        )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description="Run one job.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        type_hints = get_type_hints(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _job_parameters(job):
            _add_option(
                subparser, parameter.name, type_hints[parameter.name], parameter.default
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
    return parser


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    option_values, arguments = vars(options), {}
    for parameter in _job_parameters(options.job):
        if is_dataclass(parameter.default):
            field_values = {
                field.name: option_values[field.name]
                for field in fields(parameter.default)
            }
            arguments[parameter.name] = type(parameter.default)(**field_values)
        else:
            arguments[parameter.name] = option_values[parameter.name]
    if arguments.get("topic"):
        arguments["topic"] = open_topic(spark, arguments["topic"])
    return arguments


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job, and save its result as Parquet or show its first rows."""
    options = build_parser(modules).parse_args(argv)
    spark = build_session(f"wickline {options.job.__name__}")
    try:
        result_df = options.job(spark, **_build_job_arguments(spark, options))
    except _EXPECTED_FAILURES as error:
        print(f"wickline: {error}", file=sys.stderr)
        return 1
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
    return 0
