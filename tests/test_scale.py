"""Scalability tests covering query plans, key skew and shared storage."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_rows
from tests.datasets import WEIGHTS, make_activity_grid
from tierline import Weights, segment
from tierline.operators.joins import join_lookup, join_null_safe
from tierline.operators.ordered import with_preceding_totals
from tierline.queries import history, tiers
from tierline.schemas import ACTIVITY, FILE_LINES
from tierline.session import session_settings
from tierline.workspace import CHECKPOINT_DIR, get_shared_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame: a third of the rows have a null key and another third share one key."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 1 THEN 0 WHEN 2 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_join_matches_null_safe_join(
    spark, hot_rows, no_shortcuts, how
):
    lookup_df = spark.createDataFrame(
        [(None, "a"), (0, "b"), (0, "c"), (2, "d"), (-1, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        join_lookup(hot_rows, lookup_df, ["key"], 5, how),
        join_null_safe(hot_rows, lookup_df, ["key"], how),
    )


def test_shuffle_join_spreads_skewed_keys_across_partitions(
    spark, hot_rows, no_shortcuts, plan_of
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(
            hot_rows, hot_rows.select("key").distinct(), ["key"], 302
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
        assert "SortMergeJoin" in plan_of(joined_df)
    assert max(row["count"] for row in partition_counts) < 900 / 5


def test_running_totals_are_correct_when_group_spans_partitions(
    spark, hot_rows, small_tasks
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = with_preceding_totals(
            hot_rows, ["key"], [F.desc("id")], {"before": "id"}, 300
        )
        totals = {
            row_id: preceding_total for row_id, _, preceding_total in to_rows(result_df)
        }
    for descending_ids in (range(897, -1, -3), range(898, -1, -3), [5]):
        assert [totals[row_id] for row_id in descending_ids] == [
            0,
            *accumulate(descending_ids),
        ][:-1]


def test_fit_survives_executor_loss_without_rereading_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    result = segment(
        spark.createDataFrame(make_activity_grid(), ACTIVITY).mapInArrow(
            count_rows, ACTIVITY
        ),
        Weights(WEIGHTS),
    )
    members = to_rows(result.members())
    ranges = to_rows(result.ranges())

    # Simulate executor loss by dropping its shuffle output and cached RDDs.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert_same_rows(result.members(), members)
    assert_same_rows(result.ranges(), ranges)
    assert rows_read.value == len(make_activity_grid())


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf=conf, checkpoint_folders=checkpoint_dirs
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR: "hdfs:///shared"})
    assert [get_shared_dir(session)] == session.checkpoint_folders == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(mock_cluster_session({}))
