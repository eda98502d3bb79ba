"""Test that executor memory usage does not grow with partition size or accumulate from earlier work."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import TextGenerator
from tierline.llm import batches, drop_toxic, encoding, recipe
from tierline.session import SHUFFLE_PARTITIONS, session_settings, shrink_executor_heaps

MAX_BYTES = 3 << 20


@pytest.fixture
def long_docs(spark, monkeypatch):
    """Yield 12 MB of synthetic text in one partition. Tasks fail if a batch exceeds ``MAX_BYTES``."""
    original_text_runs = batches.text_runs
    max_bytes = MAX_BYTES

    def checked_text_runs(texts, *args):
        if texts.nbytes > max_bytes:
            raise ValueError(f"a batch of {texts.nbytes} bytes")
        return original_text_runs(texts, *args)

    monkeypatch.setattr(batches, "text_runs", checked_text_runs)
    with session_settings(spark, {SHUFFLE_PARTITIONS: 1}):
        yield spark.range(0, 600, 1, 1).selectExpr(
            "id AS doc_id", "repeat('and so on ', 2000) AS text"
        )


def test_token_files_are_written_and_read_back_in_small_batches(long_docs, monkeypatch):
    batch_bytes_udf = F.arrow_udf(lambda ids: pa.repeat(ids.nbytes, len(ids)), "long")
    monkeypatch.setattr(recipe, "ids_checksum", lambda: batch_bytes_udf("ids"))
    batch_sizes = [row.ids_crc32 for row in recipe.export_tokens(long_docs).collect()]
    assert len(batch_sizes) == 600 and max(batch_sizes) <= MAX_BYTES


def test_toxicity_filter_scores_small_batches(long_docs):
    model = SimpleNamespace(score=lambda texts: pa.repeat(0.25, len(texts)))
    assert drop_toxic(long_docs, model).count() == 600
    assert drop_toxic(long_docs, model, threshold=0.25).count() == 0


def test_shrink_executor_heaps_frees_objects_that_survived_earlier_gc(spark):
    java = spark.sparkContext._jvm.java
    runtime = java.lang.Runtime.getRuntime()
    large_list = java.util.ArrayList(16 << 20)
    java.lang.System.gc()
    large_list.trimToSize()
    used_bytes_before = runtime.totalMemory() - runtime.freeMemory()
    shrink_executor_heaps(spark)
    assert runtime.totalMemory() - runtime.freeMemory() < used_bytes_before - (32 << 20)


def test_encoder_cache_is_bounded_with_long_words(monkeypatch):
    monkeypatch.setattr(encoding, "_MOST_REMEMBERED_BYTES", 50_000, raising=False)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER).read_text(
        encoding="utf-8"
    )
    gen = TextGenerator(1)
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(50):
        text = "the " + "".join(gen.words(500))
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]
        assert encoder._words.nbytes + encoder._ids.nbytes < 100_000
