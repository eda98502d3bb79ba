"""Streaming jobs that maintain per-member frequencies and tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.scoring import apply_weights, with_scores
from tierline.operators.tiers import with_tiers_from_cuts
from tierline.operators.weights import Weights
from tierline.schemas import (
    ACTIVITY,
    BOOLEAN,
    MEMBER_FREQ,
    MEMBER_TIERS,
    SUBJECT_MEMBER,
    conform_to_schema,
    schema_of,
)
from tierline.sources.keyed_table import StreamTable
from tierline.streaming.job import LARGE_STATE_CONF, WeightedStreamingJob


class MemberFreqStream(WeightedStreamingJob):
    """Maintains each member's ``freq`` per subject. Each batch upserts only the members it changed.

    ``sums`` also holds each subject's running total in a row flagged ``is_total``. All sums retain the
    exact numeric type of the weights, so they match the results of a batch run.
    """

    reads = ACTIVITY.names
    settings = LARGE_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str, weights: Weights):
        super().__init__(spark, folder, weights)
        schema = schema_of(
            MEMBER_FREQ[:-1], is_total=BOOLEAN, freq=self.weights.sum_type
        )
        self.sums = StreamTable(
            spark, f"{self.folder}/freq", schema, [*SUBJECT_MEMBER, "is_total"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        grouped = apply_weights(stream, self.weights).groupingSets(
            [SUBJECT_MEMBER, ["classification"]], *SUBJECT_MEMBER
        )
        return grouped.agg(
            F.expr("grouping_id() > 0 AS is_total"), F.expr("sum(value) AS freq")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sums.upsert(batch_df, batch_id)

    def is_written(self, batch_id: int) -> bool:
        return self.sums.has_applied(batch_id)

    def members(self) -> DataFrame:
        """Return each member's exact ``freq``, excluding the subject totals."""
        return self.sums.read().filter("NOT is_total").drop("is_total")

    def result(self) -> DataFrame:
        return conform_to_schema(self.members(), MEMBER_FREQ)


class TierStream(MemberFreqStream):
    """Maintains each member's score and tier using ``cuts``, which must have at most one row per subject.

    Scores are relative to a total that changes with every batch, so members without new activity are
    also rescored. Rescoring scans the stored frequencies once and never rereads historical activity.
    """

    def __init__(
        self, spark: SparkSession, folder: str, weights: Weights, cuts: DataFrame
    ):
        super().__init__(spark, folder, weights)
        self.cuts = cuts
        self.tiers = StreamTable(
            spark, f"{self.folder}/tiers", MEMBER_TIERS, SUBJECT_MEMBER
        )

    def after_batch(self, batch_id: int) -> None:
        totals = (
            self.sums.read()
            .filter("is_total")
            .selectExpr("classification", "freq AS total")
        )
        self.tiers.replace(
            with_tiers_from_cuts(
                with_scores(self.members(), totals, self.weights), self.cuts
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.tiers.read()
