"""Command-line interface that exposes each job and query as a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators.frames import literal_frame
from crashmart.plans import (
    analysis,
    dashboard,
    delivery,
    estimates,
    exports,
    ingest,
    landing,
    mining,
    models,
    quality,
    rebuild,
    records,
    reports,
    revisions,
    star,
    user_sql,
)
from crashmart.session import build_session
from crashmart.sources.jdbc import Database
from crashmart.sources.store import Store, publish
from crashmart.streaming import jobs, matching
from crashmart.streaming.feeds import Feed

_BATCH_MODULES = (
    landing,
    ingest,
    records,
    star,
    delivery,
    exports,
    quality,
    revisions,
    rebuild,
)
_QUERY_MODULES = (reports, dashboard, user_sql, analysis, mining, estimates, models)
_STREAM_MODULES = (jobs, matching)

# Parsers for non-string arguments, keyed by type annotation prefix.
_PARSERS = {"Feed": Feed, "Database": Database, "Mapping": json.loads}


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the current tables in a job's output folder, with their row counts and file paths."""
    store = Store(spark, folder)
    tables = [(name, store.row_count(name), store.paths(name)) for name in store.names]
    return literal_frame(
        spark, tables, "table_name string, row_count bigint, paths array<string>"
    )


def discover_commands() -> dict[str, Callable]:
    """Find public functions whose first parameter is ``spark``. Streaming commands are prefixed with ``stream_``."""
    commands = {}
    for module in (*_BATCH_MODULES, *_QUERY_MODULES, *_STREAM_MODULES):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_api
                and next(iter(inspect.signature(function).parameters)) == "spark"
            ):
                commands[f"stream_{name}" if module in _STREAM_MODULES else name] = (
                    function
                )
    return {**commands, "list_tables": list_tables}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crashmart", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also store the result as a table in this folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in _get_command_parameters(function):
            if dataclasses.is_dataclass(parameter.default):
                for field, default in dataclasses.asdict(parameter.default).items():
                    _add_option(subparser, field, default)
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=_get_type_parser(parameter))
            else:
                _add_option(subparser, parameter.name, parameter.default, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashmart").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )

    function = discover_commands()[args.command]
    result = function(
        spark,
        **{
            parameter.name: _get_argument_value(parameter, args)
            for parameter in _get_command_parameters(function)
        },
    )
    if not isinstance(result, DataFrame):
        result.awaitTermination()
        return
    if args.save:
        result = publish(result, args.save, args.command)
    result.show(args.show, truncate=120)


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _get_type_parser(parameter: inspect.Parameter) -> Callable[[str], object]:
    return next(
        (
            parser
            for prefix, parser in _PARSERS.items()
            if parameter.annotation.startswith(prefix)
        ),
        str,
    )


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default: object,
    parameter: inspect.Parameter | None = None,
) -> None:
    flag = "--" + name.replace("_", "-")
    if default is None:
        is_sequence = parameter.annotation.startswith("Sequence")
        parser.add_argument(
            flag, type=_get_type_parser(parameter), nargs="+" if is_sequence else None
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _get_argument_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if dataclasses.is_dataclass(parameter.default):
        fields = dataclasses.asdict(parameter.default)
        return dataclasses.replace(
            parameter.default, **{field: getattr(args, field) for field in fields}
        )
    return getattr(args, parameter.name)
