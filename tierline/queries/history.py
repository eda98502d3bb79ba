"""Queries over the run history and the incrementally merged tables."""

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import history
from tierline.plans import loading, maintenance
from tierline.plans.publication import new_run_id
from tierline.queries.tiers import repeatable_tiers
from tierline.sources.data_folder import DataFolder
from tierline.workspace import get_scratch_path


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy CSV history records as typed rows with run numbers, quarantining invalid records."""
    output_dir = get_scratch_path(spark, "imported")
    lines = DataFolder(spark, data_dir).history_lines()
    return loading.import_history(
        lines, f"{output_dir}/history", f"{output_dir}/quarantine"
    )


def history_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tiers per run and subject, flagging subjects that were skipped or appended twice."""
    return history.audit_runs(DataFolder(spark, data_dir).tier_history())


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into a persisted table of the latest record per member and subject."""
    table = maintenance.CompactedHistory(spark, get_scratch_path(spark, "compacted"))
    table.rebuild(DataFolder(spark, data_dir).tier_history())
    return table.read()


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods that each member spent in the same tier."""
    return history.compute_tier_periods(DataFolder(spark, data_dir).tier_history())


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who changed tier, entered or left between consecutive runs."""
    return history.count_tier_transitions(DataFolder(spark, data_dir).tier_history())


def member_tier_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new run into the latest tiers from the history and report new, changed and removed members."""
    table = maintenance.TierTable(spark, get_scratch_path(spark, "tiers"))
    table.replace(
        history.latest_members(DataFolder(spark, data_dir).tier_history()), "earlier"
    )
    return table.merge_run(repeatable_tiers(spark, data_dir), new_run_id())


def freq_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the member frequency table incrementally, merging one load month at a time.

    The latest batch is replayed to simulate a retry; the merge is idempotent and skips it.
    """
    data = DataFolder(spark, data_dir)
    table = maintenance.FrequencyTable(spark, get_scratch_path(spark, "freq"))
    batches = maintenance.monthly_batches(data.timed_activity(), data.weights())
    for month, freq in [*batches, *batches[-1:]]:
        table.merge_month(freq, month)
    return table.read()
