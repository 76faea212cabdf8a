"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from lakeferry.commands import JOBS
from lakeferry.session import build_session
from lakeferry.sources.jdbc import JdbcWarehouse
from lakeferry.sources.parquet import scan_parquet, sink_parquet
from lakeferry.sources.warehouse import CatalogWarehouse, Warehouse

SUBJECT_AREAS = (
    "dimensions",
    "sales",
    "customers",
    "products",
    "organisation",
    "cases",
    "trips",
    "streaming",
)

_HELP = {
    DataFrame: "path of a Parquet dataset",
    Warehouse: 'JSON file with "url", and optionally "schema", "connections" and "options"; '
    'or with "database" for the Spark catalog',
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions that return a DataFrame in each subject's ``queries`` module."""
    modules = (
        importlib.import_module(f"lakeferry.{subject}.queries")
        for subject in SUBJECT_AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def list_queries() -> str:
    """List the available queries and their descriptions."""
    return "\n".join(
        f"{name:32}{_get_docstring_summary(query)}"
        for name, query in discover_queries().items()
    )


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a query on a directory of raw tables, and write the result to Parquet or preview it."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"no query {name!r}; the list command names them all")
    result = queries[name](spark, tables)
    if output:
        sink_parquet(result, output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print any non-DataFrame result."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    try:
        result = command(**_resolve_arguments(command, options))
    except ValueError as error:
        parser.exit(2, f"lakeferry: {error}\n")
    if result is not None and not isinstance(result, DataFrame):
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeferry")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in {"list": list_queries, "query": run_query, **JOBS}.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        subparser.set_defaults(command=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type in _HELP:
        parser.add_argument(flag, required=True, help=_HELP[arg_type])
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif arg_type in (str, int, float) and parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif arg_type in (str, int, float):
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default %(default)s"
        )


def _resolve_arguments(
    command: Callable[..., object], options: dict[str, object]
) -> dict[str, object]:
    arguments = dict(options)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.annotation is SparkSession:
            arguments[name] = build_session()
        elif parameter.annotation is DataFrame:
            arguments[name] = scan_parquet(build_session(), options[name])
        elif parameter.annotation is Warehouse:
            settings = json.loads(Path(options[name]).read_text())
            warehouse_cls = JdbcWarehouse if "url" in settings else CatalogWarehouse
            arguments[name] = warehouse_cls(build_session(), **settings)
    return arguments


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return function.__doc__.partition("\n")[0]
