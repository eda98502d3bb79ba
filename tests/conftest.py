import os

import pytest
from tierline import build_session
from tierline.session import BROADCAST_ROWS, TASK_ROWS, session_settings

QUERY_INPUTS = ("sf0.01", "awkward", "unscorable", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": (base_dir / "shared").as_uri(),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Timestamps are timezone-naive, so a session time zone with daylight saving must not affect results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_shortcuts(spark):
    """Lower the row thresholds so small inputs skip the broadcast and single-task fast paths."""
    with session_settings(spark, {TASK_ROWS.key: 8, BROADCAST_ROWS.key: 0}):
        yield


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task row limit so groups of more than a few points exceed it."""
    with session_settings(spark, {TASK_ROWS.key: 8}):
        yield
