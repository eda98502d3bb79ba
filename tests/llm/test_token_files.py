import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import TextGenerator, table
from tierline.llm import OrcLayout, encoding, read_token_files, write_token_files
from tierline.llm.encoding import Encoder
from tierline.llm.token_files import ids_checksum
from tierline.session import session_settings

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
PIECES = [*"aZé1.,!?'~ \n\u00a0\u0301\x1cΣ😀", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE], ids=["words", "bytes"])
def encoders(request):
    encoder = Encoder(request.param.read_text(encoding="utf-8"))
    assert encoder.remembers == (request.param == WORD_BPE)
    return encoder, Tokenizer.from_file(str(request.param))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_MOST_REMEMBERED", 100)
        ids = encoder.encode(pa.array(texts)).to_pylist()
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_cases_round_trip_across_multiple_files(spark, tmp_path):
    generator = TextGenerator(1)
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    rows = [
        (doc_id, generator.text(20))
        for doc_id in generator.sample(range(-100, 1000), 200)
    ]
    rows += [
        (2000, None),
        (2001, ""),
        (2002, generator.text(50_000)),
        (None, "no id"),
        *[(2003, "same")] * 90,
        (2003, "b"),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(table(spark, rows), str(tmp_path), WORD_BPE, end_id=1)
    actual = (
        read_token_files(spark, str(tmp_path))
        .withColumn("crc", ids_checksum())
        .orderBy("start")
        .collect()
    )

    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, *row.ids) for row in actual], expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert all(
        row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in actual
    )
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 4
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == [*sorted(stored_doc_ids[:-1]), None]
    )
    with pytest.raises(AnalysisException):
        write_token_files(table(spark, rows), str(tmp_path), WORD_BPE, end_id=1)


def test_stripes_are_read_in_parallel_and_lookups_skip_rows(spark, tmp_path):
    docs = spark.range(0, 60_000, 2, 1).selectExpr(
        "id AS doc_id", "CAST(xxhash64(id) AS string) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs, str(tmp_path), WORD_BPE, 1, OrcLayout(stripe_bytes=100_000)
        )
    (file,) = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1000
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": file.stat().st_size // 3}
    ):
        assert (
            read_token_files(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )

    def count_scanned_rows(doc_id: int) -> int:
        lookup = spark.read.orc(str(file)).filter(f"doc_id = {doc_id}")
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID is absent but within the min/max range of one row index entry, so only the Bloom filter can rule it out.
    assert 0 < count_scanned_rows(30_500) <= 1000 and count_scanned_rows(30_501) == 0
