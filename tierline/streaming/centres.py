"""Streaming job that incrementally updates cluster centres and cut points."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.clustering import CENTRES, Models, adapt, fit_optimal
from tierline.operators.histogram import ScoreHistogram
from tierline.operators.joins import join_lookup, union_all
from tierline.operators.tiers import cut_points
from tierline.operators.weights import Weights
from tierline.schemas import BIGINT, DOUBLE, INT, SUBJECT_MEMBER, schema_of
from tierline.sources.keyed_table import StreamTable
from tierline.streaming.members import MemberFreqStream
from tierline.subjects import NUM_CLUSTERS
from tierline.workspace import materialise_and_count

CENTRE_LOG = schema_of(
    batch=BIGINT,
    classification=INT,
    members=BIGINT,
    total=DOUBLE,
    centres=CENTRES,
    low_cut=DOUBLE,
    high_cut=DOUBLE,
)


class CentreStream(MemberFreqStream):
    """Updates and logs each subject's cluster centres and cut points on every micro-batch.

    Members updated by a batch move from the histogram bin for their stored ``freq`` to the bin for
    their new one. A subject is fitted from scratch only once, when it first has enough members.
    Later batches warm-start from the rescaled previous centres and run a few iterations of Lloyd's
    algorithm, in which at most one centre is relocated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: Weights,
        steps_per_batch: int = 10,
    ):
        super().__init__(spark, folder, weights)
        self.steps_per_batch = steps_per_batch
        bins_schema = schema_of(
            classification=INT,
            freq=DOUBLE,
            members=BIGINT,
            freq_sum=self.weights.sum_type,
        )
        self.bins = StreamTable(
            spark, f"{self.folder}/bins", bins_schema, ["classification", "freq"]
        )
        self.log = StreamTable(
            spark, f"{self.folder}/centres", CENTRE_LOG, ["batch", "classification"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sums, row_count = materialise_and_count(batch_df)
        new_freqs = sums.filter("NOT is_total")
        old_freqs = join_lookup(
            self.members(),
            new_freqs.select(*SUBJECT_MEMBER),
            SUBJECT_MEMBER,
            row_count,
            "semi",
        )
        bin_key_exprs = ("classification", "CAST(freq AS double) AS freq")
        bin_deltas = [
            new_freqs.selectExpr(*bin_key_exprs, "1L AS members", "freq AS freq_sum"),
            old_freqs.selectExpr(*bin_key_exprs, "-1L AS members", "-freq AS freq_sum"),
        ]
        updated_bins = (
            union_all([*bin_deltas, self.bins.read()])
            .groupBy(self.bins.key)
            .agg(F.expr("sum(members) AS members"), F.expr("sum(freq_sum) AS freq_sum"))
        )
        # Write the bins first, because the deltas depend on the member frequencies from before this batch.
        self.bins.replace(updated_bins.filter("members > 0"), batch_id)
        super().write_batch(sums, batch_id)

    def after_batch(self, batch_id: int) -> None:
        if self.log.has_applied(batch_id):
            return
        histogram = ScoreHistogram(self.bins.read(), self.weights)
        points = histogram.points()
        initial_models = self._carried_centres(histogram)
        fitted_dfs = (
            [adapt(points, initial_models, self.steps_per_batch).rows]
            if initial_models.size
            else []
        )
        if initial_models.size < histogram.groups or not fitted_dfs:
            fitted_dfs.append(
                fit_optimal(points.with_group_columns(initial_models.rows, "anti")).rows
            )
        models = replace(
            initial_models,
            rows=union_all(fitted_dfs),
            size=histogram.groups,
            k=NUM_CLUSTERS,
        )
        models_with_cuts = join_lookup(
            models.rows, cut_points(models), models.key, models.size
        )
        log_entries = join_lookup(
            models_with_cuts, histogram.sizes, models.group, histogram.groups
        )
        self.log.upsert(log_entries.withColumn("batch", F.lit(batch_id)), batch_id)

    def _carried_centres(self, histogram: ScoreHistogram) -> Models:
        """Return the latest logged centres, rescaled to preserve their positions relative to the average member."""
        latest_entries = (
            self.log.read()
            .groupBy("classification")
            .agg(F.expr("max_by(struct(*), batch) AS last"))
        )
        member_ratio = "last.members / members"
        rescale_expr = f"centre -> array(centre[0] * total / last.total * {member_ratio}, centre[1] * {member_ratio})"
        rescaled_centres = join_lookup(
            latest_entries, histogram.sizes, histogram.group, histogram.groups
        ).selectExpr(
            "classification",
            "0 AS fit",
            f"transform(last.centres, {rescale_expr}) AS centres",
        )
        return Models.of(rescaled_centres, histogram.group, dimensions=2)

    def result(self) -> DataFrame:
        return self.log.read()
