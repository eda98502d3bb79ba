"""Example-based tests for cohort retention and tier backtests."""

from datetime import date, datetime

from tests import datasets
from tests.comparing import assert_same_rows
from tierline.queries import retention


def test_implausible_event_times_fall_back_to_load_month(spark, tmp_path):
    january, march, april = (datetime(2025, month, 10) for month in (1, 3, 4))
    times_by_card = [
        (1, datetime(1970, 1, 1), march),
        (1, datetime(2031, 1, 1), april),
        (2, march, april),
        (3, january, march),
        (3, None, april),
    ]
    rows = [
        ("m", card, 61, 1, 1, 1, event_time, load_time)
        for card, event_time, load_time in times_by_card
    ]
    expected = [
        (2, date(2025, 1, 1), 0, 1, 1.0),
        (2, date(2025, 1, 1), 3, 1, 1.0),
        (2, date(2025, 3, 1), 0, 2, 1.0),
        (2, date(2025, 3, 1), 1, 1, 0.5),
    ]
    assert_same_rows(
        retention.cohort_retention(
            spark, datasets.write(tmp_path, member_activity=rows)
        ),
        expected,
    )


def test_backtest_fits_on_training_loads_and_evaluates_on_holdout(spark, tmp_path):
    train_end = datetime(2025, 10, 2, 23)
    holdout_start = datetime(2025, 10, 3)
    latest = datetime(2025, 12, 31, 5)
    train = [
        (*row, latest, train_end) for row in datasets.make_voucher_rows(1, 2, 3, 10, 50)
    ]
    holdout_counts = {0: 0, 1: 3, 4: 7, 9: 900}
    holdout = [
        (f"m{card}", card, 61, 1, 1, count, None, holdout_start)
        for card, count in holdout_counts.items()
    ]
    holdout_only = [
        (f"m{card}", card, 61, 1, 7, card, None, latest) for card in range(1, 7)
    ]
    weights = datasets.make_weight_settings(datasets.WEIGHTS)
    data_dir = datasets.write(
        tmp_path, member_activity=train + holdout + holdout_only, weight_config=weights
    )
    expected = [
        (2, 0, 1, 1, 900.0, None),
        (2, 1, 3, 2, 3.0, 0.5),
        (2, 2, 1, 0, 0.0, 0.0),
        (2, 3, 1, 1, 7.0, 3.5),
    ]
    assert_same_rows(retention.tier_backtest(spark, data_dir), expected)
