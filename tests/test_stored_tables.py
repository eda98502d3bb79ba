"""Tests that incrementally maintained tables apply each batch exactly once."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_rows
from tests.datasets import WEIGHTS, make_activity_grid, make_voucher_rows
from tierline import Weights, segment
from tierline.operators import history
from tierline.plans import maintenance
from tierline.plans.saved_models import ModelStore
from tierline.schemas import (
    ACTIVITY,
    BIGINT,
    MEMBER_FREQ,
    MEMBER_TIERS,
    STRING,
    schema_of,
)

KEY_VALUE_SCHEMA = schema_of(key=STRING, value=BIGINT)


def raise_write_error(*_):
    raise OSError("disk full")


def test_replayed_month_is_skipped_after_restart(spark, tmp_path):
    freq_df = spark.createDataFrame([(2, None, 1, None, 1, 1.5)], MEMBER_FREQ)
    for month, is_new in ((1, True), (3, True), (1, False), (2, True)):
        table = maintenance.FrequencyTable(spark, str(tmp_path))
        assert table.merge_month(freq_df, date(2025, month, 1)) == is_new
    assert to_rows(table.read()) == [(2, None, 1, None, 1, 4.5, 3, date(2025, 3, 1))]


def test_merge_month_writes_deltas_and_compaction_keeps_sums_exact(spark, tmp_path):
    def make_freq_df(num_members: int, freq: str):
        columns = [
            "4 AS classification",
            "'m' AS name",
            "id AS vipid",
            "1 AS brandid",
            "1 AS copid",
        ]
        return spark.range(num_members).selectExpr(
            *columns, f"CAST({freq} AS decimal(38, 1)) AS freq"
        )

    table = maintenance.FrequencyTable(spark, str(tmp_path))
    table.merge_month(make_freq_df(100, "0.1"), date(2025, 1, 1))
    for month in range(2, 12):
        table.merge_month(
            make_freq_df(1, "0.1" if month < 11 else "-1"), date(2025, month, 1)
        )
    row_counts = [
        spark.read.parquet(str(version)).count()
        for version in sorted(tmp_path.glob("[0-9]*"))
    ]
    assert row_counts == [100, *[1] * 8, 100, 1]
    assert to_rows(table.read().filter("vipid = 0").select("freq", "batches")) == [
        (0.0, 11)
    ]


def test_merge_run_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    def make_members_df(*rows):
        return spark.createDataFrame(
            [(name, 1, None, 1, 1.0, 1, *rest) for name, *rest in rows], MEMBER_TIERS
        )

    table = maintenance.TierTable(spark, str(tmp_path))
    table.merge_run(
        make_members_df(
            ("up", 1, 2), ("down", 3, 2), ("same", 2, 2), ("gone", 1, 2), ("kept", 3, 4)
        ),
        "first",
    )
    second_run_df = make_members_df(
        ("up", 2, 2), ("down", 1, 2), ("same", 2, 2), ("new", 3, 2)
    )
    changes = table.merge_run(second_run_df, "second").collect()
    assert len(changes) == 6 and all(row.change == row.name for row in changes)
    for run_id in ("second", "second-under-another-id"):
        table.merge_run(second_run_df, run_id)
        assert_same_rows(
            table.read(), second_run_df.union(make_members_df(("kept", 3, 4)))
        )


def test_saving_model_replaces_only_its_own_subjects(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    first = segment(
        spark.createDataFrame(make_activity_grid(), ACTIVITY), Weights(WEIGHTS)
    )
    second = segment(
        spark.createDataFrame(make_voucher_rows(*range(9)), ACTIVITY), Weights(WEIGHTS)
    )
    store.save(first.models)
    store.save(second.models)
    expected_df = first.models.rows.filter("classification != 2").union(
        second.models.rows
    )
    assert_same_rows(store.load().rows, expected_df.withColumn("fit", F.lit(0)))
