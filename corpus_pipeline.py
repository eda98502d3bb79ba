"""Corpus pipeline: filter raw documents, mix their sources and write token files.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the directory of Parquet tables, including the labels and the benchmark. All but the last stage preserve
the schema of ``docs``. Null and empty texts pass the three filters, null ids are preserved, and empty
input produces empty output. Each stage first frees executor memory left over from earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from tierline.llm import (
    cycling_weights,
    drop_contaminated,
    drop_near_duplicates,
    drop_toxic,
    mix_sources,
    recipe,
)
from tierline.llm.tables import store
from tierline.session import shrink_executor_heaps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic at a 0.5 threshold, after normalising obfuscated spellings."""
    shrink_executor_heaps(spark)
    return drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, linked by 80% overlap of five-word shingles."""
    shrink_executor_heaps(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    shrink_executor_heaps(spark)
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Copies keep the original document id."""
    shrink_executor_heaps(spark)
    return mix_sources(docs, cycling_weights(docs, recipe.SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows to ORC token files, then read them back and return each row's location and checksum."""
    shrink_executor_heaps(spark)
    return recipe.export_tokens(docs, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing token files to ``path`` (default: the shared directory).

    Intermediate results are materialised as Parquet, so losing an executor only requires rerunning one task.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, export_stage) = STAGES
    for _, stage in transform_stages:
        docs = store(stage(spark, docs, sf_dir))
    return export_stage(spark, docs, sf_dir, path)
