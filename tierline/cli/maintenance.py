"""Commands for input validation and table maintenance."""

from argparse import Namespace
from datetime import date

from tierline.cli.options import add_job, rows, table, weights
from tierline.operators.periods import filter_by_load_month
from tierline.operators.scoring import aggregate_member_freq, apply_weights
from tierline.plans import loading, maintenance
from tierline.schemas import TIMED_ACTIVITY
from tierline.session import build_session


def add_commands(subparsers) -> None:
    add_job(subparsers, "screen", screen, ["activity"])
    add_job(subparsers, "load", load, ["lines"])
    parser = add_job(subparsers, "merge-freq", merge_freq, ["activity", "weights"])
    parser.add_argument(
        "--month",
        required=True,
        type=month,
        metavar="YYYY-MM",
        help="a month whose loads are all in",
    )
    parser = add_job(subparsers, "backfill", backfill, ["activity", "weights"])
    parser.add_argument(
        "--months",
        nargs="+",
        type=month,
        metavar="YYYY-MM",
        help="default: every month with loads",
    )
    add_job(subparsers, "import-history", import_history, ["lines"])
    add_job(subparsers, "compact-history", compact_history, ["history"])
    add_job(subparsers, "merge-ranges", merge_ranges, ["ranges"])


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def screen(arguments: Namespace) -> None:
    """Quarantine invalid activity rows and show data quality warnings for the rest."""
    summary_df = loading.screen_activity(
        table(arguments, "activity").read(), arguments.output
    )
    summary_df.orderBy("verdict", "acttype").show(100)


def load(arguments: Namespace) -> None:
    """Ingest files that have not been loaded yet and quarantine malformed lines."""
    loading.DeliveryStore(build_session(), arguments.output).load_new_files(
        table(arguments, "lines").read()
    )


def merge_freq(arguments: Namespace) -> None:
    """Merge one load month into the stored member frequencies, unless it is already merged."""
    activity_df = filter_by_load_month(
        rows(arguments, "activity", TIMED_ACTIVITY), arguments.month
    )
    freq_df = aggregate_member_freq(apply_weights(activity_df, weights(arguments)))
    merged = maintenance.FrequencyTable(build_session(), arguments.output).merge_month(
        freq_df, arguments.month
    )
    print("merged" if merged else "already merged")


def backfill(arguments: Namespace) -> None:
    """Backfill month-end score snapshots."""
    activity_df = rows(arguments, "activity", TIMED_ACTIVITY)
    maintenance.backfill_month_ends(
        activity_df, weights(arguments), arguments.output, arguments.months
    )


def import_history(arguments: Namespace) -> None:
    """Parse legacy CSV history into typed rows and quarantine malformed lines."""
    lines_df = table(arguments, "lines").read()
    loading.import_history(
        lines_df, f"{arguments.output}/history", f"{arguments.output}/quarantine"
    )


def compact_history(arguments: Namespace) -> None:
    """Store the latest record for each member and subject."""
    maintenance.CompactedHistory(build_session(), arguments.output).rebuild(
        table(arguments, "history").read()
    )


def merge_ranges(arguments: Namespace) -> None:
    """Merge the range log into the table of current cut points."""
    maintenance.CurrentRanges(build_session(), arguments.output).merge_log(
        table(arguments, "ranges").read()
    )
