"""Streaming jobs that maintain small aggregates: subject totals and daily activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.scoring import (
    filter_eligible_activity,
    fill_missing_subjects,
    apply_weights,
)
from tierline.operators.tiers import format_totals_report
from tierline.operators.weights import Weights
from tierline.schemas import BIGINT, DATE, DOUBLE, INT, schema_of
from tierline.sources.keyed_table import StreamTable
from tierline.sources.totals_file import TotalsFile
from tierline.streaming.job import SMALL_STATE_CONF, StreamingJob, WeightedStreamingJob

SUBJECT_TOTALS = schema_of(classification=INT, activity_rows=BIGINT, total=DOUBLE)
DAILY_ACTIVITY = schema_of(
    classification=INT,
    act_day=DATE,
    activity_rows=BIGINT,
    count_sum=BIGINT,
    late_rows=BIGINT,
)

# A row is late if its load time is more than this many hours after its event time.
LATE_HOURS = 72


class SubjectTotalsStream(WeightedStreamingJob):
    """Maintains each subject's row count and weighted total, and overwrites the totals report after every batch."""

    reads = ("acttype", "count")
    settings = SMALL_STATE_CONF
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, weights: Weights):
        super().__init__(spark, folder, weights)
        self.totals = StreamTable(
            spark, f"{self.folder}/subjects", SUBJECT_TOTALS, ["classification"]
        )
        self.report = TotalsFile(spark, self.folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        by_subject = apply_weights(stream, self.weights).groupBy("classification")
        return by_subject.agg(
            F.expr("count(*) AS activity_rows"), F.expr("sum(value) AS total")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.replace(batch_df, batch_id)

    def is_written(self, batch_id: int) -> bool:
        return self.totals.has_applied(batch_id)

    def after_batch(self, batch_id: int) -> None:
        self.report.replace(format_totals_report(self.totals.read()))

    def result(self) -> DataFrame:
        return fill_missing_subjects(self.totals.read(), self.weights.subjects).fillna(
            0, ["activity_rows"]
        )


class DailyActivityStream(StreamingJob):
    """Aggregates activity by subject and event date. Late-arriving rows update the totals for their event date."""

    reads = ("acttype", "count", "act_time", "load_time")
    settings = SMALL_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = StreamTable(
            spark, f"{self.folder}/days", DAILY_ACTIVITY, ["classification", "act_day"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_eligible_activity(stream)
            .groupBy("classification", F.expr("CAST(act_time AS date) AS act_day"))
            .agg(
                F.expr("count(*) AS activity_rows"),
                F.expr("sum(`count`) AS count_sum"),
                F.expr(
                    f"count_if(load_time > act_time + INTERVAL {LATE_HOURS} HOURS) AS late_rows"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def is_written(self, batch_id: int) -> bool:
        return self.days.has_applied(batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
