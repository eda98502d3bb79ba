"""Tests that streaming results do not depend on batch boundaries, arrival order or crashes."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import to_rows
from tests.datasets import WEIGHTS, make_voucher_rows
from tierline import Weights, score_members
from tierline.queries import activity_sql, scoring_sql, streams_sql
from tierline.schemas import ACTIVITY
from tierline.streaming.ingest import FileIngestStream, DeduplicationStream
from tierline.streaming.inputs import parquet_stream, text_line_stream
from tierline.streaming.members import MemberFreqStream, TierStream
from tierline.streaming.totals import DailyActivityStream, SubjectTotalsStream

SQL_BY_STREAM = {
    MemberFreqStream: scoring_sql.MEMBER_FREQ,
    TierStream: streams_sql.LIVE_TIERS,
    SubjectTotalsStream: streams_sql.SUBJECT_TOTALS,
    DailyActivityStream: streams_sql.DAILY_ACTIVITY,
    DeduplicationStream: streams_sql.DISTINCT_ACTIVITY,
    FileIngestStream: activity_sql.FILE_LEDGER,
}


def raise_cluster_error(*_):
    raise OSError("lost the cluster")


def make_single_row_batch_stream(spark, input_dir: Path, rows: list[tuple]):
    for row in rows:
        spark.createDataFrame([row], ACTIVITY).repartition(1).write.parquet(
            str(input_dir), mode="append"
        )
    return parquet_stream(spark, str(input_dir), ACTIVITY, batch_bytes=1)


def test_reversals_in_later_batches_cancel_exactly(spark, tmp_path):
    rows = [
        *(("m", card, 1, 1, 4, count) for card, count in enumerate([1, 2, -3])),
        *make_voucher_rows(5),
    ]
    cuts_df = spark.createDataFrame(
        [(2, 1.0, 2.0)], "classification int, low_cut double, high_cut double"
    )
    job = TierStream(
        spark, f"{tmp_path}/job", Weights({(4, 1): 0.1, (2, 1): 1.0}), cuts_df
    )
    job.catch_up(
        make_single_row_batch_stream(spark, tmp_path / "inbox", rows), partitions=2
    )
    assert to_rows(job.result()) == [("m0", 0, 61, 1, 5.0, 1_000_000, 3, 2)]
    assert len(list(tmp_path.glob("job/tiers/[0-9]*"))) == 2


@pytest.mark.parametrize("is_text", [True, False], ids=["text", "parquet"])
def test_files_with_old_mtime_are_loaded_once_while_running_and_after_restart(
    spark, tmp_path, is_text
):
    input_dir = tmp_path / "inbox"
    staging_file = tmp_path / "draft"
    input_dir.mkdir()

    def write_backdated_file(days_ago: int) -> None:
        if is_text:
            staging_file.write_text("m\t1\t1\t1\t1\t5\t\\N\n")
        else:
            pq.write_table(
                spark.createDataFrame(make_voucher_rows(5), ACTIVITY).toArrow(),
                staging_file,
            )
        os.utime(staging_file, (time.time(), time.time() - days_ago * 86_400))
        staging_file.rename(input_dir / f"{days_ago}-days-ago")

    def make_job_and_stream():
        if is_text:
            return FileIngestStream(spark, f"{tmp_path}/job"), text_line_stream(
                spark, str(input_dir)
            )
        return MemberFreqStream(
            spark, f"{tmp_path}/job", Weights(WEIGHTS)
        ), parquet_stream(spark, str(input_dir), ACTIVITY)

    def get_total(job) -> float:
        return sum(row[-1] for row in job.result().collect())

    job, stream = make_job_and_stream()
    query = job.start(stream, interval="100 milliseconds", partitions=2)
    try:
        for days_ago in (0, 60):
            write_backdated_file(days_ago)
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert get_total(job) == 10
    write_backdated_file(61)
    job, stream = make_job_and_stream()
    job.catch_up(stream)
    assert get_total(job) == 15


def test_restart_reuses_persisted_weights(spark, tmp_path):
    MemberFreqStream(spark, str(tmp_path), Weights(WEIGHTS))
    assert MemberFreqStream(
        spark, str(tmp_path), Weights({(1, 1): 0.1})
    ).weights == Weights(WEIGHTS)


def test_running_job_ingests_text_files_on_arrival(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = FileIngestStream(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    query = job.start(
        text_line_stream(spark, str(input_dir)), interval="100 milliseconds"
    )
    # Synthetic input: a valid line with a carriage return in its name field, and a malformed line.
    valid_line = "a\rb\t1\t2\t3\t1\t5\t2026-01-01 00:00:00\n"
    try:
        for name, text in (
            ("monday.tsv", valid_line + "torn\n"),
            ("tuesday.tsv", valid_line * 2),
        ):
            (tmp_path / name).write_bytes(text.encode())
            (tmp_path / name).rename(input_dir / name)
            # The first call can return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    ledger = {Path(name).name: counts for name, *counts in to_rows(job.result())}
    assert ledger == {"monday.tsv": [1, 1, 0, 0, 5], "tuesday.tsv": [2, 0, 0, 0, 10]}
    assert to_rows(job.store.activity.read().select("name")) == [("a\rb",)] * 3
    assert to_rows(job.store.quarantine.read().select("line", "status")) == [
        ("torn", "bad_fields")
    ]
