"""Queries that run each corpus operator with its default settings on a directory of Parquet tables.

Every function takes ``(spark, data_dir)`` and processes full tables. The directory contains ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import recipe
from tierline.llm.decontamination import contamination_report
from tierline.llm.embeddings import Hyperplanes, near_duplicate_vectors
from tierline.llm.licences import scan_licences
from tierline.llm.lines import dedup_lines
from tierline.llm.minhash import MinHash, near_duplicate_groups
from tierline.llm.mixing import cycling_weights, plan_mix
from tierline.llm.pii import find_personal_data
from tierline.llm.pii_patterns import PATTERN_KINDS
from tierline.llm.recipe import read_table
from tierline.llm.toxicity import THRESHOLD, score_toxicity
from tierline.llm.urls import judge_urls


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"),
        recipe.train_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cycling_weights(docs, recipe.SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as ORC token files, then read them back to return each document's offset and checksum."""
    return recipe.export_tokens(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label, linking pairs with a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), Hyperplanes(0.98), within="label"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document. The ``base`` columns cover verbatim mentions only."""
    return (
        scan_licences(read_table(spark, data_dir, "documents"))
        .withColumn("base", F.expr("filter(matches, match -> match.is_mention)"))
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS long) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the regex-matched spans."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return (
        find_personal_data(read_table(spark, data_dir, "documents"))
        .withColumn("base", F.expr("filter(spans, span -> span.by_pattern)"))
        .selectExpr(
            "doc_id",
            *(
                f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
                for kind in PATTERN_KINDS
            ),
            f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
            f"{format_spans_sql('spans')} AS spans",
        )
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), recipe.url_rules(spark))
