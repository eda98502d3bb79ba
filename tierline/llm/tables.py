"""Helpers for materialising intermediate tables and joining them back to their source documents."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierline.llm.batches import SMALL_BATCH_CONF
from tierline.operators.joins import join_lookup
from tierline.session import session_settings
from tierline.workspace import materialise_as_table

# Ids can be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

_STORE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_CONF,
}


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _STORE_CONF):
        return materialise_as_table(df)


def store_and_aggregate(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Materialise ``df`` and evaluate a SQL aggregate in the same pass. A null aggregate is returned as 0."""
    observation = Observation()
    stored = store(df.observe(observation, F.expr(agg_expr).alias("measure")))
    return stored, observation.get["measure"] or 0


def optimizer_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator so the optimizer cannot inline it into downstream expressions."""
    return F.explode(F.array(column))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, nesting the original columns in ``document`` to avoid name collisions."""
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.struct("*").alias("document"),
    )


def without(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on the document key, preserving the original columns."""
    keys, key_count = store_and_aggregate(
        excluded_docs.select(*DOCUMENT_KEY).distinct()
    )
    return join_lookup(
        with_document_key(docs), keys, DOCUMENT_KEY, key_count, "anti"
    ).select("document.*")
