"""Commands for listing and running queries."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.queries import (
    clusters,
    history,
    publishing,
    range_log,
    retention,
    scoring,
    streams,
    tiers,
)
from tierline.session import build_session

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        publishing,
        scoring,
        clusters,
        tiers,
        retention,
        history,
        range_log,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def add_commands(subparsers) -> None:
    parser = subparsers.add_parser(
        "query", help=compute.__doc__, description=compute.__doc__
    )
    parser.set_defaults(command=compute)
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; without it, show some rows",
    )

    subparsers.add_parser("list", help=list_queries.__doc__).set_defaults(
        command=list_queries
    )


def compute(arguments: Namespace) -> None:
    """Run a query against a directory of Parquet tables."""
    result_df = QUERIES[arguments.name](build_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def list_queries(arguments: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
