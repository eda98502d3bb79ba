"""Queries that publish results to files and database tables, and read back the published output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.clustering import fit_optimal
from tierline.operators.history import latest_members
from tierline.operators.joins import join_lookup, union_all
from tierline.operators.scoring import subject_totals, apply_weights
from tierline.operators.tiers import (
    to_range_rows,
    summarise_tiers,
    format_totals_report,
)
from tierline.plans.brands import publish_brand_tiers
from tierline.plans.erasure import find_orphaned_cards, erase_cards
from tierline.plans.publication import Run, new_run_id, run_segmentation
from tierline.plans.segmentation import score_histogram, segment
from tierline.queries import staging
from tierline.queries.tiers import repeatable_tiers, tier_summary
from tierline.schemas import RANGE_LOG, RANGES
from tierline.sources.data_folder import DataFolder
from tierline.sources.member_files import History, Snapshots
from tierline.sources.tables import ParquetTable
from tierline.sources.totals_file import TotalsFile
from tierline.subjects import GAME, PROFILE, REVIEW, SUBJECTS, VOUCHER, Subject
from tierline.workspace import materialise, get_scratch_path


def _publish(
    spark: SparkSession, data_dir: str, subjects: Sequence[Subject]
) -> DataFrame:
    with staging.run_sources(DataFolder(spark, data_dir)) as sources:
        return run_segmentation(
            spark, sources, staging.create_empty_destinations(spark), subjects
        ).members


def voucher_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier members by points redeemed for vouchers, and publish the snapshot, history and range."""
    return _publish(spark, data_dir, [VOUCHER])


def game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier members by weighted game activity, and publish the snapshot, history and range."""
    return _publish(spark, data_dir, [GAME])


def profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier members by profile completion activity, and publish the snapshot, history and range."""
    return _publish(spark, data_dir, [PROFILE])


def review_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier members by order reviews and referrals, and publish the snapshot, history and range."""
    return _publish(spark, data_dir, [REVIEW])


def all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: tier and publish all four subjects, and write the totals report."""
    return _publish(spark, data_dir, SUBJECTS)


def rerun_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline twice against the same destinations and return their row counts per subject."""
    destinations = staging.create_empty_destinations(spark)
    with staging.run_sources(DataFolder(spark, data_dir)) as sources:
        run_segmentation(spark, sources, destinations)
        run_segmentation(spark, sources, destinations)
    return destinations.inventory()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a run, then return the history with each subject's range row count."""
    destinations = staging.create_empty_destinations(spark)
    with staging.run_sources(DataFolder(spark, data_dir)) as sources:
        run_id = run_segmentation(
            spark, sources, destinations, stop_after="history"
        ).run_id
    Run(spark, destinations, run_id).publish()
    range_counts = (
        destinations.ranges.read()
        .groupBy("acttype")
        .count()
        .toDF("classification", "range_rows")
    )
    return join_lookup(
        destinations.history.read(),
        range_counts,
        ["classification"],
        len(SUBJECTS),
        "left",
    )


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier members within each brand, and publish members and ranges per brand and subject."""
    data = DataFolder(spark, data_dir)
    members_path = get_scratch_path(spark, "brand-members")
    return publish_brand_tiers(
        data.activity(), data.weights(), members_path, staging.create_range_table(spark)
    )


def range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each subject's score range and member count per tier to a database table, and return the rows."""
    data = DataFolder(spark, data_dir)
    histogram = score_histogram(data.activity(), data.weights())
    ranges = materialise(
        to_range_rows(summarise_tiers(histogram, fit_optimal(histogram.points())))
    )
    staging.create_range_table(spark).append(ranges.select(RANGES.names))
    return ranges


def totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-line totals report and return the four subject totals with the line read back from the file."""
    data = DataFolder(spark, data_dir)
    totals = materialise(
        format_totals_report(
            subject_totals(apply_weights(data.activity(), data.weights()))
        )
    )
    report = TotalsFile(spark, get_scratch_path(spark, "report"))
    report.replace(totals)
    return totals.withColumn("value", report.read().scalar())


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed snapshots from the latest history, overwrite the voucher and game ones, and return all snapshots."""
    data = DataFolder(spark, data_dir)
    snapshots = Snapshots(spark, get_scratch_path(spark, "snapshots"))
    snapshots.replace(latest_members(data.tier_history()))
    snapshots.replace(
        segment(data.activity(), data.weights([VOUCHER, GAME]), "repeatable").members()
    )
    return snapshots.read()


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new run to the CSV history of previous runs and return the full history."""
    data = DataFolder(spark, data_dir)
    history = History(spark, get_scratch_path(spark, "history"))
    history.append(data.tier_history(), "earlier")
    history.append(repeatable_tiers(spark, data_dir), new_run_id())
    return history.read()


def range_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new run's rows to the shared range log and return the full log."""
    data = DataFolder(spark, data_dir)
    log_table = ParquetTable(spark, get_scratch_path(spark, "range-log"), RANGE_LOG)
    log_table.append(data.range_log())
    log_table.append(to_range_rows(tier_summary(spark, data_dir)).select(RANGES.names))
    return log_table.read()


def member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase cards that no longer have activity from all snapshots and histories, and return the remaining rows."""
    data = DataFolder(spark, data_dir)
    history_df = data.tier_history()
    output_dir = get_scratch_path(spark, "published")
    snapshots = Snapshots(spark, f"{output_dir}/snapshots")
    history = History(spark, f"{output_dir}/history")
    snapshots.replace(latest_members(history_df))
    history.append(history_df, "earlier")
    stores = {"snapshot": snapshots, "history": history}
    erase_cards(find_orphaned_cards(history_df, data.activity()), stores.values())
    return union_all(
        store.read().select(F.lit(name).alias("store"), "*")
        for name, store in stores.items()
    )
