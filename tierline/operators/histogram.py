"""The score histogram: a compact aggregate of all members, used for clustering and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.clustering import Points
from tierline.operators.scoring import with_scores
from tierline.operators.weights import Weights
from tierline.subjects import NUM_CLUSTERS
from tierline.workspace import materialise, materialise_measured

# Members are clustered on these two features without scaling.
SCORE_POINT = "array(freq, CAST(fraction AS double))"


class ScoreHistogram:
    """Member counts per group and ``freq``. A group is keyed by the ``by`` columns and the subject.

    Within a group ``freq`` determines the score, so members with equal ``freq`` are equivalent
    downstream. Billions of members usually reduce to a few thousand distinct values, and a single
    pass is enough to derive exact totals, fits, ranks and member counts.

    Attributes:
        group: The group key columns.
        sizes: One row per group: ``activity_rows``, ``members``, ``total``, its number of ``bins``,
            and ``peak``, the largest absolute ``freq``.
        groups, largest_group: The number of groups and the maximum number of bins per group.
        bin_count, member_count: The total number of bins and members across all groups.
    """

    def __init__(self, freq: DataFrame, weights: Weights, by: Sequence[str] = ()):
        """Aggregate ``freq``, whose rows are either members or bins with ``members`` and ``freq_sum``."""
        self.weights = weights
        self.by = tuple(by)
        self.group = (*by, "classification")
        activity_rows_expr = (
            "activity_rows"
            if "activity_rows" in freq.columns
            else "CAST(NULL AS bigint)"
        )
        members_expr, freq_sum_expr = (
            ("members", "freq_sum")
            if "freq_sum" in freq.columns
            else ("1", "exact_freq")
        )
        self._bins = materialise(
            freq.withColumnRenamed("freq", "exact_freq")
            .groupBy(*self.group, F.expr("CAST(exact_freq AS double) AS freq"))
            .agg(
                F.expr(f"sum({members_expr}) AS members"),
                F.expr(f"sum({freq_sum_expr}) AS freq_sum"),
                F.expr(f"sum({activity_rows_expr}) AS activity_rows"),
            )
        )
        group_stats = self._bins.groupBy(*self.group).agg(
            F.expr("sum(activity_rows) AS activity_rows"),
            F.expr("sum(members) AS members"),
            F.expr("CAST(sum(freq_sum) AS double) AS total"),
            F.expr("max(abs(freq)) AS peak"),
            F.expr("count(*) AS bins"),
        )
        self.sizes, metrics = materialise_measured(
            group_stats,
            groups="count(*)",
            largest="max(bins)",
            bins="sum(bins)",
            members="sum(members)",
        )
        self.groups = metrics["groups"]
        self.largest_group = metrics["largest"] or 0
        self.bin_count = metrics["bins"] or 0
        self.member_count = metrics["members"] or 0

    def score(self, freq: DataFrame) -> DataFrame:
        """Add ``total``, ``group_members`` and ``fraction`` to the rows of groups that can be scored."""
        in_range_groups = self.sizes.filter(~self.weights.score_overflows("peak"))
        totals = in_range_groups.selectExpr(
            *self.group, "total", "members AS group_members"
        )
        return with_scores(freq, totals, self.weights, self.by, self.groups)

    def bins(self) -> DataFrame:
        """Return one scored row per group and ``freq``, with its ``members`` and their exact ``freq_sum``."""
        return self.score(self._bins)

    def points(self, min_members: int = NUM_CLUSTERS) -> Points:
        """Return the bins as weighted ``(freq, fraction)`` points for groups with at least ``min_members``."""
        points_df = (
            self.bins()
            .filter(f"group_members >= {min_members}")
            .selectExpr(*self.group, f"{SCORE_POINT} AS point", "members")
        )
        return Points(
            points_df,
            self.group,
            dimensions=2,
            groups=self.groups,
            largest_group=self.largest_group,
        )
