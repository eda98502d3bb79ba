"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import store, store_and_aggregate
from tierline.operators.joins import join_lookup, join_null_safe
from tierline.operators.ordered import with_preceding_totals

_UNIFORM_DRAW_SQL = f"shiftrightunsigned(xxhash64(ticket, seed), 11) / {2**53}d"
_COPIES_SQL = f"floor(rate) + if({_UNIFORM_DRAW_SQL} < rate - floor(rate), 1, 0)"


@dataclass(frozen=True)
class Mixture:
    """Size and sampling settings for a data mixture.

    Attributes:
        share: Target size of the mix, as a multiple of the total input size.
        max_repeats: Cap on each source's target, as a multiple of its size. Any excess is
            redistributed among the other sources by weight.
        seed: Sampling seed, which determines the documents that get an extra copy.
        seeds_tried: Number of candidate seeds. A few long documents can push a small source far from
            its target, so each source uses the seed that comes closest.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    seeds_tried: int = 16

    def __post_init__(self):
        if self.share < 0 or min(self.max_repeats, self.seeds_tried) < 1:
            raise ValueError(
                "share must not be negative; max_repeats and seeds_tried must be at least 1"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words in a document, split on ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources, source_count = store_and_aggregate(docs.select("source").distinct())
    ranked = with_preceding_totals(
        sources, [], [F.asc_nulls_last("source")], {"rank": "1"}, source_count
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix.

    The output columns are ``doc_id``, ``source``, ``size``, the per-source ``source_size``, ``target``
    and ``rate``, and ``copies``: the integer part of the rate, plus one if a seeded hash of the id and
    text falls below its fractional part. Results are deterministic across reruns and duplicate rows.

    ``weights`` has the columns ``source`` and ``weight``. A null source is treated like any other.
    Multiple weights for a source are summed; a source with no positive, finite weight or with no words
    is excluded from the mix. Null text has size 0. Empty input returns no rows, and other columns are
    ignored.
    """
    return _build_sampling_plan(docs, weights, mixture).drop("document")


def mix_sources(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all input columns."""
    repeats = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return (
        _build_sampling_plan(docs, weights, mixture)
        .select("document", F.explode(repeats))
        .select("document.*")
    )


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    doc_hash = F.xxhash64(F.lit(mixture.seed), "doc_id", "text").alias("ticket")
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        doc_hash,
        F.struct("*").alias("document"),
    )
    doc_hashes = store(sized_docs.select("source", "size", "ticket"))
    valid_weights = weights.select("source", F.col("weight").cast("double")).filter(
        "weight > 0 AND weight < double('inf')"
    )
    sources, source_count = store_and_aggregate(
        join_null_safe(
            doc_hashes.groupBy("source").agg(F.expr("sum(size) AS source_size")),
            valid_weights.groupBy("source").agg(F.expr("sum(weight) AS weight")),
            ["source"],
            "left",
        )
    )
    rates = _compute_sampling_rates(sources, source_count, mixture)
    best_seeds = store(
        join_lookup(doc_hashes, rates, ["source"], source_count)
        .withColumn("seed", F.expr(f"explode(sequence(1, {mixture.seeds_tried}))"))
        .groupBy(*rates.columns, "seed")
        .agg(F.expr(f"sum(size * ({_COPIES_SQL})) AS taken"))
        .groupBy(*rates.columns)
        .agg(F.expr("min(struct(abs(taken - target), seed)).seed AS seed"))
    )
    return join_lookup(sized_docs, best_seeds, ["source"], source_count).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        f"{_COPIES_SQL} AS copies",
        "document",
    )


def _compute_sampling_rates(
    sources: DataFrame, source_count: int, mixture: Mixture
) -> DataFrame:
    """Compute each source's ``target`` and ``rate`` by water-filling. Scales to any number of sources.

    Redistributing the excess until no source exceeds its cap converges to ``min(cap, weight * level)``
    for one common level. Sources saturate in order of ``cap / weight``. Capping a prefix of that order
    and distributing the remainder never overestimates the level and is exact for one prefix, so the
    level is the maximum over all prefixes.
    """
    capped = sources.withColumn("cap", F.col("source_size") * mixture.max_repeats)
    weighted = capped.filter("weight IS NOT NULL")
    total_size, total_cap = capped.agg(
        F.sum("source_size"), F.expr("sum(if(weight IS NULL, 0, cap))")
    ).first()
    excess = mixture.share * (total_size or 0) - (total_cap or 0)
    sort_order = [F.expr("cap / weight").desc(), "source"]
    running_totals = with_preceding_totals(
        weighted,
        [],
        sort_order,
        {"other_caps": "cap", "others": "weight"},
        source_count,
    )
    level = running_totals.agg(
        F.max((F.expr("other_caps + cap") + excess) / F.expr("others + weight"))
    ).first()[0]
    target = F.least(
        F.col("cap").cast("double"), F.coalesce("weight", F.lit(0.0)) * (level or 0.0)
    )
    return store(
        capped.select("source", "source_size", target.alias("target")).withColumn(
            "rate", F.expr("coalesce(try_divide(target, source_size), 0d)")
        )
    )
