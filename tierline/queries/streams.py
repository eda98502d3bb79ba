"""Queries that run the streaming jobs by replaying a stored table in several batches.

For each batch the job restarts from its folder, processes the available data and stops, as it would
under a scheduler. Every query here therefore exercises restart recovery.
"""

from pyspark.sql import DataFrame, Observation, SparkSession

from tierline.operators.range_log import published_cuts
from tierline.queries.clusters import CENTRE_LISTS
from tierline.session import partitions_for
from tierline.sources.data_folder import DataFolder
from tierline.streaming.centres import CentreStream
from tierline.streaming.ingest import FileIngestStream, DeduplicationStream
from tierline.streaming.inputs import replay
from tierline.streaming.job import StreamingJob
from tierline.streaming.members import MemberFreqStream, TierStream
from tierline.streaming.totals import DailyActivityStream, SubjectTotalsStream
from tierline.workspace import materialise, get_scratch_path


def _run_replay(
    job: type[StreamingJob], df: DataFrame, arrival_col: str = "load_time", **job_kwargs
) -> DataFrame:
    spark = df.sparkSession
    job_dir = get_scratch_path(spark, "stream")
    observation = Observation()
    for stream in replay(
        df, arrival_col, job.reads, f"{job_dir}/input", size=observation
    ):
        job(spark, job_dir, **job_kwargs).catch_up(
            stream, partitions_for(spark, observation.get["rows"])
        )
    return job(spark, job_dir, **job_kwargs).result()


def stream_member_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weighted activity per member and subject."""
    data = DataFolder(spark, data_dir)
    return _run_replay(MemberFreqStream, data.timed_activity(), weights=data.weights())


def stream_subject_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the four subject totals and their text report."""
    data = DataFolder(spark, data_dir)
    return _run_replay(
        SubjectTotalsStream, data.timed_activity(), weights=data.weights()
    )


def stream_tier_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of scores and tiers using the latest published cuts."""
    data = DataFolder(spark, data_dir)
    cuts = materialise(published_cuts(data.range_log()))
    return _run_replay(
        TierStream, data.timed_activity(), weights=data.weights(), cuts=cuts
    )


def stream_centre_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's cluster centres and cuts after every batch, updated incrementally without refitting."""
    data = DataFolder(spark, data_dir)
    updates = _run_replay(CentreStream, data.timed_activity(), weights=data.weights())
    return updates.selectExpr(
        "batch",
        "classification",
        "members",
        "total",
        *CENTRE_LISTS,
        "low_cut",
        "high_cut",
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by subject and event date, updating past dates when late rows arrive."""
    return _run_replay(
        DailyActivityStream, DataFolder(spark, data_dir).timed_activity()
    )


def stream_repeat_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate activity so that redelivered rows do not inflate scores."""
    return _run_replay(
        DeduplicationStream, DataFolder(spark, data_dir).timed_activity()
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each delivered line exactly once and return the per-file ingestion ledger."""
    return _run_replay(
        FileIngestStream, DataFolder(spark, data_dir).delivered_lines(), "line_id"
    )
