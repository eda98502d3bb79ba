"""Tests that erasure deletes all data for the given cards and preserves other rows. All members are synthetic."""

import json

import pytest

from tests import datasets
from tests.comparing import assert_same_rows
from tierline import (
    Destinations,
    ParquetTable,
    Run,
    Sources,
    erase_cards,
    run_segmentation,
)
from tierline.cli import main
from tierline.plans import erasure
from tierline.schemas import CARDS, MEMBER_TIERS
from tierline.sources.files import Folder
from tierline.sources.member_files import History, Snapshots
from tierline.sources.tables import small_table

RETAINED_ROWS = [
    (name, card, 61, None, 0.1, -3, 1, 1)
    for name in datasets.EDGE_CASE_NAMES
    for card in (None, 1, 1)
]
ERASED_ROWS = [
    ("gone", 7, 61, 1, 2.0, 5, 2, 1),
    ("gone too", 7, None, 2, 2.0, 5, 2, 1),
    ("gone", 8, 1, 1, 1.0, 1, 1, 2),
]
UNAFFECTED_ROWS = [("other", 2, 61, 1, 1.0, 1, 1, 3)]


def table(spark, rows, schema):
    return small_table(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).coalesce(1)


def snapshot_files(directory) -> dict:
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in directory.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def cards(spark):
    return table(spark, [(7,), (7,), (8,), (9,), (None,)], CARDS)


@pytest.fixture
def history(spark, tmp_path):
    store = History(spark, f"{tmp_path}/old runs")
    store.append(
        table(spark, RETAINED_ROWS + ERASED_ROWS + UNAFFECTED_ROWS, MEMBER_TIERS), "007"
    )
    return store


def test_erasure_rewrites_only_affected_files_and_is_idempotent(
    spark, history, cards, tmp_path
):
    stores = [history, Snapshots(spark, f"{tmp_path}/absent")]
    before = snapshot_files(tmp_path)
    assert erase_cards(cards, stores) == len(ERASED_ROWS)
    after = snapshot_files(tmp_path)
    assert_same_rows(history.read(), RETAINED_ROWS + UNAFFECTED_ROWS)
    assert after.keys() == before.keys()
    assert not any(b"gone" in content for _, content in after.values())
    assert {path.parts[-3] for path in after if after[path] != before[path]} == {
        "subject=1",
        "subject=2",
    }
    assert erase_cards(cards, stores) == 0
    assert snapshot_files(tmp_path) == after


def test_erasure_handles_many_cards_and_multiple_file_batches(
    history, cards, no_shortcuts, monkeypatch
):
    monkeypatch.setattr(erasure, "_FILES_AT_ONCE", 1)
    assert erase_cards(cards, [history]) == len(ERASED_ROWS)
    assert_same_rows(history.read(), RETAINED_ROWS + UNAFFECTED_ROWS)


def test_interrupted_erasure_can_be_retried_without_data_loss(
    history, cards, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("The store is unreachable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "replace_bytes", raise_os_error)
        erase_cards(cards, [history])
    assert_same_rows(
        history.read().filter("vipid IS NULL OR vipid < 7"),
        RETAINED_ROWS + UNAFFECTED_ROWS,
    )
    erase_cards(cards, [history])
    assert_same_rows(history.read(), RETAINED_ROWS + UNAFFECTED_ROWS)


def test_resumed_run_does_not_restore_erased_cards(spark, tmp_path, capsys):
    rows = [(*row, None, None) for row in datasets.make_activity_grid()]
    weights = datasets.make_weight_settings(datasets.WEIGHTS)
    data_dir = datasets.write(tmp_path, member_activity=rows, weight_config=weights)
    sources = Sources(
        *(
            ParquetTable(spark, f"{data_dir}/{name}.parquet")
            for name in ("member_activity", "weight_config")
        )
    )
    destinations = Destinations.under(
        spark, f"{tmp_path}/out", ParquetTable(spark, f"{tmp_path}/ranges")
    )
    run_segmentation(
        spark, sources, destinations, run_id="monday", stop_after="snapshots"
    )

    table(spark, [(3,)], CARDS).write.parquet(f"{tmp_path}/cards")
    assert (
        main(["erase", f"--cards=parquet:{tmp_path}/cards", f"--output={tmp_path}/out"])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"erased_rows": 8}
    Run(spark, destinations, "monday").publish()
    for store in (destinations.snapshots, destinations.history):
        assert_same_rows(
            store.read().groupBy("vipid").count(), [(card, 4) for card in (1, 2, 4, 5)]
        )
