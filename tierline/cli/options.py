"""Shared CLI options and helpers for resolving table arguments."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierline.operators.weights import Weights
from tierline.schemas import conform_to_schema
from tierline.session import build_session
from tierline.sources.tables import CatalogTable, DatabaseTable, ParquetTable, Table

_TABLE_HELP = (
    "A TABLE is catalog:NAME, parquet:PATH or database:NAME; the last needs --jdbc-url."
)


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def add_job(
    subparsers,
    name: str,
    command: Callable[[Namespace], int | None],
    tables: Sequence[str],
) -> ArgumentParser:
    """Register a subcommand that takes ``tables`` and an output directory, using its docstring as help text."""
    parser = subparsers.add_parser(
        name, help=command.__doc__, description=command.__doc__, epilog=_TABLE_HELP
    )
    parser.set_defaults(command=command)
    for option in tables:
        parser.add_argument(f"--{option}", required=True, metavar="TABLE")
    parser.add_argument("--output", required=True, metavar="FOLDER")
    parser.add_argument("--jdbc-url", metavar="URL")
    parser.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        type=Path,
        help="a JSON object with the login",
    )
    return parser


def table(arguments: Namespace, option: str) -> Table:
    """Resolve a CLI option to a catalog, Parquet or JDBC table."""
    match (getattr(arguments, option) or "").split(":", 1):
        case ["catalog", name]:
            return CatalogTable(build_session(), name)
        case ["parquet", path]:
            return ParquetTable(build_session(), path)
        case ["database", name] if arguments.jdbc_url:
            properties = (
                json.loads(arguments.jdbc_properties.read_text())
                if arguments.jdbc_properties
                else {}
            )
            return DatabaseTable(build_session(), arguments.jdbc_url, name, properties)
    raise UsageError(f"--{option} needs a TABLE. {_TABLE_HELP}")


def rows(arguments: Namespace, option: str, schema: StructType) -> DataFrame:
    """Read the table specified by ``option``, validate it and conform it to ``schema``."""
    return conform_to_schema(table(arguments, option).read(), schema)


def weights(arguments: Namespace) -> Weights:
    return Weights.from_settings(table(arguments, "weights").read())
