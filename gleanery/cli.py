"""Command-line interface: `python -m gleanery QUERY DATA_DIR [options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from gleanery import plans, streaming
from gleanery.sources.fetch import download

Queries = dict[str, Callable[..., DataFrame]]

DATE_ARGUMENT_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
# Maps a query parameter's type annotation to its `add_argument` keyword arguments.
ARGUMENT_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    Sequence[str]: {"type": str, "nargs": "*"},
    date: DATE_ARGUMENT_KWARGS,
    date | None: DATE_ARGUMENT_KWARGS,
    Sequence[date]: {**DATE_ARGUMENT_KWARGS, "nargs": "*"},
}


def get_module_queries(module: ModuleType) -> Queries:
    """Return a module's public `(spark, data_dir, ...)` functions, excluding `read_*`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith(("_", "read_"))
    }


def find_queries() -> Queries:
    """Discover the built-in queries in the `plans` and `streaming` packages."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries |= get_module_queries(importlib.import_module(module.name))
    return dict(sorted(queries.items()))


def _add_arguments(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add required query parameters as positional arguments and optional ones as flags."""
    _, *parameters = inspect.signature(query).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif kwargs := ARGUMENT_KWARGS_BY_TYPE.get(parameter.annotation):
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="(%(default)s)", **kwargs
            )
    parser.add_argument(
        "--save", help="write the result to this new folder, as Parquet"
    )


def build_parser(queries: Queries) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, deriving arguments from its signature."""
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Run a query on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        _add_arguments(subparser, query)
    return parser


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Run one of `queries` (the built-in queries by default) and show or save the result."""
    parser = build_parser(queries or {"download": download, **find_queries()})
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    result_df = query(SparkSession.builder.appName("gleanery").getOrCreate(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
