"""Tests for tier periods and transitions on edge-case histories. All members are synthetic."""

import pytest

from tests.comparing import assert_same_rows
from tierline.operators.history import compute_tier_periods, count_tier_transitions
from tierline.schemas import TIER_HISTORY

ANN_KEY = ("ann", 1, 61, 1)
NULL_MEMBER_KEY = (None, None, None, None)


@pytest.fixture
def history_of(spark):
    """Return a factory that builds a tier history DataFrame from (subject, member key, run, tier) tuples."""

    def build(*rows):
        history_rows = [
            (run, *member_key, 1.0, 1, tier, subject)
            for subject, member_key, run, tier in rows
        ]
        return spark.createDataFrame(history_rows, TIER_HISTORY)

    return build


def test_period_ends_on_absence_or_tier_change_but_not_on_duplicates_or_skipped_subject(
    history_of,
):
    history = history_of(
        *[(1, NULL_MEMBER_KEY, run, 2) for run in (1, 2, 5, 6)] * 500,
        *[(1, ANN_KEY, run, tier) for run, tier in ((1, 1), (5, 1), (6, 3))],
        (2, ANN_KEY, 3, 3),
    )
    expected = [
        (1, *NULL_MEMBER_KEY, 1, 6, 2, 4, True),
        (1, *ANN_KEY, 1, 1, 1, 1, False),
        (1, *ANN_KEY, 5, 5, 1, 1, False),
        (1, *ANN_KEY, 6, 6, 3, 1, True),
        (2, *ANN_KEY, 3, 3, 3, 1, True),
    ]
    assert_same_rows(compute_tier_periods(history), expected)


def test_periods_and_transitions_do_not_span_subjects(history_of):
    history = history_of(
        (1, ANN_KEY, 1, 2),
        (2, ANN_KEY, 2, 2),
        (1, NULL_MEMBER_KEY, 2, 1),
        (2, NULL_MEMBER_KEY, 1, 1),
    )
    expected = [(1, *ANN_KEY, 1, 1, 2, 1, False), (2, *ANN_KEY, 2, 2, 2, 1, True)]
    assert_same_rows(compute_tier_periods(history).filter("name = 'ann'"), expected)
    transitions = [(1, 2, 0), (1, 0, 1), (2, 0, 2), (2, 1, 0)]
    assert_same_rows(
        count_tier_transitions(history),
        [(subject, 1, 2, *tiers, 1, 1.0) for subject, *tiers in transitions],
    )


def test_conflicting_tiers_resolve_to_max_and_null_tier_counts_as_absent(history_of):
    tiers_by_run = {1: [3], 2: [1, 3, None], 3: [3, 2], 4: [None], 5: [3]}
    history = history_of(
        *((1, ANN_KEY, run, tier) for run in tiers_by_run for tier in tiers_by_run[run])
    )
    assert_same_rows(
        compute_tier_periods(history),
        [(1, *ANN_KEY, 1, 3, 3, 3, False), (1, *ANN_KEY, 5, 5, 3, 1, True)],
    )


def test_null_subject_forms_own_group_and_null_run_sorts_first(history_of):
    history = history_of(
        (None, ANN_KEY, None, 1), (None, ANN_KEY, 4, 1), (None, NULL_MEMBER_KEY, 4, 1)
    )
    assert_same_rows(
        compute_tier_periods(history),
        [
            (None, *ANN_KEY, None, 4, 1, 2, True),
            (None, *NULL_MEMBER_KEY, 4, 4, 1, 1, True),
        ],
    )
    assert_same_rows(
        compute_tier_periods(history_of((None, NULL_MEMBER_KEY, None, 2))),
        [(None, *NULL_MEMBER_KEY, None, None, 2, 1, True)],
    )


def test_empty_history_has_no_periods_or_transitions(history_of):
    assert (
        compute_tier_periods(history_of()).isEmpty()
        and count_tier_transitions(history_of()).isEmpty()
    )
