"""Command-line interface. Each command module registers its own subcommands with the parser."""

import argparse
import logging
from collections.abc import Sequence

from tierline.cli import maintenance, queries, runs, streams
from tierline.cli.options import UsageError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="tierline", description="Engagement scores and tiers on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (runs, maintenance, streams, queries):
        module.add_commands(subparsers)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    try:
        return arguments.command(arguments) or 0
    except UsageError as error:
        parser.error(str(error))
