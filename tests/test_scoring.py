"""Example-based tests for weights, scores, tiers and their summaries."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_rows
from tests.datasets import (
    WEIGHTS,
    make_activity_grid,
    make_weight_settings,
    make_voucher_rows,
)
from tierline import (
    GAME,
    SUBJECTS,
    VOUCHER,
    SchemaError,
    Subject,
    Weights,
    score_members,
    segment,
)
from tierline.operators.joins import union_all
from tierline.operators.rescoring import compare_deduplicated_scores
from tierline.operators.scoring import subject_status
from tierline.schemas import (
    ACTIVITY,
    TIERS_WITH_CUTS,
    WEIGHT_SETTINGS,
    conform_to_schema,
)
from tierline.session import session_settings

STANDARD_WEIGHTS = Weights(WEIGHTS)

GRID_RANGES = {
    1: "1058823-1811764,3;1811764-3317647,1;3317647-3317647,1",
    2: "16666-83333,3;83333-216666,1;216666-216666,1",
    3: "22972-44594,3;44594-87837,1;87837-87837,1",
    4: "636363-1727272,3;1727272-3909090,1;3909090-3909090,1",
}


@pytest.fixture
def activity(spark):
    return lambda rows: spark.createDataFrame(rows, ACTIVITY)


def collect_column(df, column: str) -> list:
    return [row[column] for row in df.orderBy("classification", "vipid").collect()]


def collect_ranges(segmentation) -> dict:
    return dict(to_rows(segmentation.ranges().select("acttype", "rang")))


def without(*excluded_keys) -> Weights:
    return Weights(
        {key: weight for key, weight in WEIGHTS.items() if key not in excluded_keys}
    )


@pytest.mark.parametrize("method", ["optimal", "repeatable", "restarts"])
def test_weights_apply_per_activity_code_and_both_cuts_are_inclusive(activity, method):
    result = segment(activity(make_activity_grid()), STANDARD_WEIGHTS, method)
    assert collect_column(result.members(), "freq") == [
        *(22.5, 28.5, 38.5, 52.5, 70.5),
        *(2, 5, 10, 17, 26),
        *(17, 23, 33, 47, 65),
        *(28, 46, 76, 118, 172),
    ]
    assert collect_column(result.members(), "clu_category") == [1, 1, 1, 2, 3] * 4
    assert collect_ranges(result) == GRID_RANGES
    assert (
        result.totals().first().value
        == "6000.0000====440.0000====18500.0000====212.5000"
    )


@pytest.mark.parametrize("method", ["optimal", "mllib"])
def test_tier_boundaries_differ_from_cluster_boundaries(activity, method):
    result = segment(
        activity(make_voucher_rows(1, 3, 30, 34, 80, 84, 150, 154, 242, 246)),
        STANDARD_WEIGHTS,
        method,
    )
    assert collect_column(result.members(), "clu_category") == [
        1,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
    ]
    assert collect_ranges(result) == {2: "488-40038,5;40038-119140,4;119140-120117,1"}


def test_equal_cuts_assign_all_members_to_low_tier(activity):
    result = segment(activity(make_voucher_rows(*[1] * 8)), STANDARD_WEIGHTS)
    assert collect_ranges(result) == {2: "62500-62500,8;62500-62500,0;62500-62500,0"}


def test_negative_bounds_keep_their_sign_and_are_truncated_toward_zero(activity):
    result = segment(
        activity(make_voucher_rows(1, 3, 30, 34, 80, 84, 150, 154, 242, 246)),
        Weights({(2, 1): -0.5}),
    )
    assert collect_ranges(result) == {2: "-120117--40038,5;-40038--976,4;-976--488,1"}


def test_per_subject_runs_match_full_run(activity):
    range_dfs = [
        segment(activity(make_activity_grid()), Weights(WEIGHTS, (subject,))).ranges()
        for subject in SUBJECTS
    ]
    assert dict(to_rows(union_all(range_dfs).select("acttype", "rang"))) == GRID_RANGES


@pytest.mark.parametrize(
    ("counts", "scores"), [((41, 39), [512499, 487500]), ((-1, 4), [-333333, 1333333])]
)
def test_scores_divide_first_and_truncate_toward_zero(activity, counts, scores):
    assert (
        collect_column(
            score_members(activity(make_voucher_rows(*counts)), Weights({(2, 1): 1.0})),
            "fraction",
        )
        == scores
    )


def test_missing_weight_defaults_to_zero(activity):
    scores_df = score_members(activity(make_activity_grid()), without((2, 1), (4, 5)))
    assert (
        collect_column(scores_df.filter(f"classification = {VOUCHER.id}"), "fraction")
        == [0] * 5
    )
    assert (
        collect_column(scores_df.filter(f"classification = {GAME.id}"), "total")
        == [423.75] * 5
    )


def test_status_reports_skip_reason_per_subject(activity):
    df = activity(
        [
            row
            for row in make_activity_grid()
            if row[4] != 1 and (row[4] not in (7, 8) or row[1] < 5)
        ]
    )
    weights = Weights(without((1, 1), (1, 2)).values | {(4, 3): None})
    expected = [
        (1, "zero_total", 10, 5, 0.0),
        (2, "no_rows", 0, 0, None),
        (3, "too_few_members", 8, 4, 120.0),
        (4, "bad_weight", 30, 5, None),
    ]
    result = segment(df, weights)
    assert_same_rows(subject_status(df, weights), expected)
    assert_same_rows(result.status(), expected)
    assert result.members().isEmpty()
    assert result.totals().first().value == "========12000.0000====0.0000"


def test_invalid_score_weight_yields_total_but_no_scores(activity):
    result = segment(activity(make_activity_grid()), Weights(WEIGHTS | {(2, 1): None}))
    assert set(collect_ranges(result)) == {1, 3, 4}
    assert result.status().filter("classification = 2").first() == (
        2,
        "bad_weight",
        5,
        5,
        60.0,
    )


def test_scores_are_empty_without_valid_weights(activity):
    assert score_members(
        activity(make_activity_grid()), Weights({(4, 1): None}, (GAME,))
    ).isEmpty()


@pytest.mark.parametrize(
    ("weight", "freq"),
    [(0.1, 0.9), (1 / 3, 2.9999999997), (2**-12, 0.0021972654), (1e-30, 0.0)],
    ids=str,
)
def test_review_rows_are_rounded_before_aggregation(activity, weight, freq):
    df = activity([("a", 1, 1, 1, 9, 1)] * 9 + [("b", 2, 1, 1, 11, 1)])
    scores_df = score_members(df, Weights({(1, 1): weight, (1, 2): 1.0}))
    assert collect_column(scores_df, "freq") == [freq, 1.0]


@pytest.mark.parametrize("divisor", [1000, 7000])
def test_decimal_weights_give_same_tiers_in_any_row_order(spark, activity, divisor):
    rng = random.Random(1)
    rows = [
        ("m", rng.randrange(40), 1, 1, rng.randrange(12), rng.randint(-2, 30))
        for _ in range(3000)
    ]
    weights = Weights({key: rng.randint(1, 999) / divisor for key in WEIGHTS})
    expected = set(to_rows(segment(activity(rows), weights, "repeatable").members()))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False}
    ):
        assert (
            set(
                to_rows(
                    segment(
                        activity(rows[::-1]).repartition(7), weights, "repeatable"
                    ).members()
                )
            )
            == expected
        )


def test_reversals_with_decimal_weight_cancel_exactly(activity):
    df = activity(
        [("m", card, 1, 1, 4, count) for card, count in enumerate([1, 2, -3, 0, 0])]
    )
    assert (
        subject_status(df, Weights({(4, 1): 0.1}, (GAME,))).first().status
        == "zero_total"
    )


def test_large_weight_does_not_reduce_precision_of_other_subjects(activity):
    df = activity(
        [("m", card, 1, 1, 4, count) for card, count in enumerate([1, 1, 5, -7, 0])]
    )
    status_df = subject_status(df, Weights({(4, 1): 1 / 3, (1, 2): 100_000.0}))
    assert (
        status_df.filter(f"classification = {GAME.id}").first().status == "zero_total"
    )


def test_score_overflow_skips_only_affected_subject(activity):
    df = activity(make_activity_grid())
    weights = Weights(WEIGHTS | {(2, 1): 1e15})
    result = segment(df, weights)
    assert collect_ranges(result) == {
        subject: ranges
        for subject, ranges in GRID_RANGES.items()
        if subject != VOUCHER.id
    }
    assert result.members().count() == 15
    assert result.status().filter("status != 'ok'").collect() == [
        (2, "score_overflow", 5, 5, 60.0)
    ]
    assert_same_rows(subject_status(df, weights), result.status())


@pytest.mark.parametrize("weight", [0.0123457, 1 / 3], ids=["7 places", "16 places"])
def test_deduplication_changes_scores_only_when_duplicates_exist(activity, weight):
    weights = Weights({(4, 1): weight, (1, 1): weight})
    rows = [("m", card, 1, 1, code, card) for card in range(1, 7) for code in (4, 9)]
    for duplicates in ([], rows[:3] * 2):
        raw_df = activity(rows + duplicates).withColumn("act_time", F.lit(None))
        comparison_df = compare_deduplicated_scores(raw_df, weights)
        for column in ("freq", "fraction"):
            assert collect_column(comparison_df, column) == collect_column(
                score_members(raw_df, weights), column
            )
        assert any(collect_column(comparison_df, "fraction_change")) == bool(duplicates)


def test_max_bigint_counts_do_not_overflow(activity):
    df = activity([("m", 1, 1, 1, code, 2**63 - 1) for code in (1, 1, 4, 4)])
    for weight in (0.5, 0.123456789012345):
        freq = collect_column(
            score_members(df, Weights({(2, 1): 1.0, (4, 1): weight})), "freq"
        )
        assert freq == pytest.approx([2**64, 2**64 * weight])


def test_supports_custom_subjects(activity):
    check_ins = Subject(7, "check_in", {10: 1, 12: None}, scale=100)
    result = segment(
        activity(make_activity_grid()), Weights({(7, 1): 2.0}, (check_ins,))
    )
    assert collect_ranges(result) == {7: "10-18,3;18-32,1;32-32,1"}


def test_conflicting_settings_without_ids_invalidate_weight(spark):
    settings_df = spark.createDataFrame(
        [(2, 1, 0.5), (2, 1, 0.5), (3, 1, 0.5), (3, 1, 0.25)],
        "Subject int, Type int, Weight double",
    )
    values = Weights.from_settings(settings_df).values
    assert (values[2, 1], values[3, 1], values[4, 1]) == (0.5, None, 0.0)


def test_weights_round_trip_through_json(spark):
    weights = Weights.from_settings(
        spark.createDataFrame(
            [*make_weight_settings(WEIGHTS), (1, 4, 2, None)], WEIGHT_SETTINGS
        )
    )
    assert Weights.from_json(weights.to_json()) == Weights(WEIGHTS | {(4, 2): None})


def test_mixed_case_columns_and_narrower_types_are_accepted(spark):
    source_schema = "NAME string, vipId int, brandId smallint, copId int, actType tinyint, Count int, note string"
    assert (
        conform_to_schema(
            spark.createDataFrame([("a", 1, 2, 3, 4, 5, "x")], source_schema), ACTIVITY
        ).schema
        == ACTIVITY
    )


def test_inputs_are_validated_and_column_names_normalized_before_fit(activity):
    uppercase_df = (
        activity(make_activity_grid())
        .toDF(*(name.upper() for name in ACTIVITY.names))
        .withColumn("region", F.lit("north"))
    )
    assert segment(uppercase_df, STANDARD_WEIGHTS, by=["region"]).members().columns == [
        "region",
        *TIERS_WITH_CUTS.names,
    ]
    for job in (segment, score_members):
        with pytest.raises(SchemaError, match="count is string"):
            job(uppercase_df.withColumn("count", F.lit("3")), STANDARD_WEIGHTS)


def test_all_schema_errors_are_reported_at_once(activity):
    invalid_df = (
        activity(make_activity_grid())
        .drop("copid")
        .withColumn("count", F.lit(1.5))
        .select("*", F.col("name").alias("NAME"))
    )
    with pytest.raises(
        SchemaError,
        match="name is ambiguous; column copid is missing; column count is double",
    ):
        conform_to_schema(invalid_df, ACTIVITY)
