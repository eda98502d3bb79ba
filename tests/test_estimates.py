"""Tests that sketch estimates stay within their stated error bounds."""

import math

import pytest

from tests.comparing import to_rows
from tierline.operators import sketches
from tierline.operators.scoring import filter_eligible_activity
from tierline.schemas import ACTIVITY


def test_distinct_count_distinguishes_null_positions_in_member_key(spark):
    members = [
        ("a", 1, 5, None),
        ("a", 1, None, 5),
        (None, None, None, None),
        ("", None, None, None),
    ]
    rows = [(*member, 1, 1) for member in members]
    estimates = sketches.active_members(
        filter_eligible_activity(spark.createDataFrame(rows, ACTIVITY))
    )
    assert estimates.filter("level = 'subject'").first().members == 4


def test_heavy_hitter_threshold_is_inclusive(spark):
    rows = [("on", 0, 1, 1, 1, 1)] * 3 + [("under", 0, 1, 1, 1, 1)] * 2
    rows += [("one", card, 1, 1, 1, 1) for card in range(595)]
    heavy_hitters = sketches.find_heavy_hitters(
        filter_eligible_activity(spark.createDataFrame(rows, ACTIVITY))
    )
    assert to_rows(heavy_hitters) == [(2, "on", 0, 1, 1, 3, 600)]
