"""Default corpus build settings shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import store
from tierline.llm.token_files import ids_checksum, read_token_files, write_token_files
from tierline.llm.toxicity import ToxicityModel, fit_toxicity
from tierline.workspace import get_scratch_path

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
# Tokenizer file name and end-of-document token id.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(URL_RULES, "host string, path string, verdict string")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``path`` defaults to a new directory in shared scratch storage, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    path = path or get_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        path,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    tokens = read_token_files(docs.sparkSession, path)
    # Materialise here so the token ids are read in small batches, regardless of the downstream job's settings.
    return store(
        tokens.select("doc_id", "start", "n_tokens", ids_checksum().alias("ids_crc32"))
    )
