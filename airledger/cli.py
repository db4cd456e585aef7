"""Command-line interface, generated from the function signatures in `commands`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from airledger import commands
from airledger.plans.lake import Lake
from airledger.queries.catalog import get_public_functions
from airledger.session import build_session
from airledger.sources.topics import Batching, Source, create_source


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, such as 2026-01-03 or 2026-01-03T15:00+01:00."""
    return datetime.fromisoformat(text)


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def pairs(text: str) -> dict[str, str]:
    """Parse a mapping in the format key:value,key:value."""
    return dict(pair.split(":") for pair in text.split(","))


# Option parsers, keyed by parameter type. Each parser's function name appears in the help text.
_ARGUMENT_PARSERS = {
    datetime: iso_time,
    datetime | None: iso_time,
    timedelta: minutes,
    dict[str, str]: pairs,
    int: int,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(
        *(
            _resolve_argument(parameter, args)
            for parameter in _get_parameters(args.command)
        )
    )


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airledger",
        description="Air-quality telemetry on Spark. Times are UTC by default.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        help_text = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(
                name.replace("_", "-"), help=help_text, description=help_text
            ),
            command,
        )
    return parser


def _add_options(parser: ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for parameter in _get_parameters(command):
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type = parameter.annotation
        if param_type is Lake:
            _add_lake_options(parser)
        elif param_type is Source:
            parser.add_argument(
                flag,
                required=True,
                help="Parquet files, or kafka://servers/topic,topic",
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type is not SparkSession:
            converter = _ARGUMENT_PARSERS.get(param_type)
            parser.add_argument(
                flag,
                type=converter,
                metavar=(converter.__name__ if converter else parameter.name).upper(),
                choices=commands.CHOICES.get(parameter.name),
                help=(
                    "one of %(choices)s" if parameter.name in commands.CHOICES else None
                ),
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )
    if any(parameter.annotation is Source for parameter in _get_parameters(command)):
        _add_batching_options(parser)


def _add_lake_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("layers")
    group.add_argument(
        "--raw", required=True, help="the folder of the landing table and bronze"
    )
    group.add_argument("--clean", required=True, help="the folder of silver")
    group.add_argument(
        "--analytics", required=True, help="the folder of gold and the test report"
    )
    group.add_argument(
        "--landing-name",
        default="change_landing",
        help="the landing table's name in the raw layer",
    )
    group.add_argument(
        "--history", help="Parquet files of records that were landed elsewhere"
    )


def _add_batching_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("micro-batches")
    group.add_argument(
        "--interval",
        help="such as '10 seconds'; without it, the job ends after the backlog",
    )
    group.add_argument(
        "--max-records",
        type=int,
        default=Batching.max_records,
        help="per batch from Kafka",
    )
    group.add_argument("--max-bytes", type=int, help="per batch from files")
    group.add_argument("--max-files", type=int, help="per batch from files")


def _resolve_argument(parameter: inspect.Parameter, args: Namespace) -> object:
    param_type = parameter.annotation
    if param_type is SparkSession:
        return _get_or_create_session()
    if param_type is Lake:
        return Lake(
            _get_or_create_session(),
            args.raw,
            args.clean,
            args.analytics,
            args.landing_name,
            args.history,
        )
    value = getattr(args, parameter.name)
    if param_type is Source:
        return create_source(
            value,
            Batching(args.max_records, args.max_bytes, args.max_files, args.interval),
        )
    return value


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
