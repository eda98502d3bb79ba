"""CLI commands to assign member tiers, publish the results and erase member data."""

import json
from argparse import Namespace

from tierline.cli.options import add_job, rows, table, weights
from tierline.plans.brands import publish_brand_tiers
from tierline.plans.erasure import erase_cards
from tierline.plans.publication import (
    WRITE_STEPS,
    Destinations,
    PublicationError,
    Sources,
    member_stores,
    run_segmentation,
)
from tierline.plans.segmentation import FIT_METHODS
from tierline.schemas import ACTIVITY
from tierline.session import build_session
from tierline.subjects import PROGRAMME_BRAND, PROGRAMME_SHARD, SUBJECTS


def add_commands(subparsers) -> None:
    parser = add_job(subparsers, "run", run, ["activity", "weights", "ranges"])
    parser.add_argument(
        "--subjects",
        nargs="+",
        choices=[subject.name for subject in SUBJECTS],
        help="default: all",
    )
    parser.add_argument(
        "--method", choices=FIT_METHODS, default="optimal", help="how centres are found"
    )
    parser.add_argument("--run-id", help="name the run, or finish the one of this name")
    parser.add_argument(
        "--stop-after", choices=WRITE_STEPS, help="leave the later writes to a restart"
    )
    parser.add_argument(
        "--brand",
        type=int,
        default=PROGRAMME_BRAND,
        help="the brand label of the range rows",
    )
    parser.add_argument(
        "--shard",
        type=int,
        default=PROGRAMME_SHARD,
        help="the shard label of the range rows",
    )

    add_job(subparsers, "run-brands", run_brands, ["activity", "weights", "ranges"])
    add_job(subparsers, "erase", erase, ["cards"])


def run(arguments: Namespace) -> int:
    """Score and tier all members; publish snapshots, history, range rows and totals."""
    spark = build_session()
    sources = Sources(table(arguments, "activity"), table(arguments, "weights"))
    destinations = Destinations.under(
        spark, arguments.output, table(arguments, "ranges")
    )
    subjects = [
        subject
        for subject in SUBJECTS
        if not arguments.subjects or subject.name in arguments.subjects
    ]
    options = {
        name: getattr(arguments, name)
        for name in ("run_id", "method", "brand", "shard", "stop_after")
    }
    try:
        report = run_segmentation(spark, sources, destinations, subjects, **options)
    except PublicationError as error:
        report = error.report
    summary = {
        name: getattr(report, name)
        for name in ("run_id", "skipped", "done", "pending", "failed")
    }
    print(json.dumps(summary, default=str))
    return 1 if report.failed else 0


def run_brands(arguments: Namespace) -> None:
    """Tier members within each brand; publish members and range rows per brand."""
    activity_df = rows(arguments, "activity", ACTIVITY)
    publish_brand_tiers(
        activity_df, weights(arguments), arguments.output, table(arguments, "ranges")
    )


def erase(arguments: Namespace) -> None:
    """Erase the cards listed in a table's vipid column from the output snapshots, history and staged runs."""
    erased_rows = erase_cards(
        table(arguments, "cards").read(),
        member_stores(build_session(), arguments.output),
    )
    print(json.dumps({"erased_rows": erased_rows}))
