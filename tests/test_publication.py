"""Tests that publication writes each output exactly once, wherever a run is interrupted."""

import csv
import shutil
import uuid
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.comparing import assert_same_rows, to_rows
from tests.datasets import (
    EDGE_CASE_NAMES,
    WEIGHTS,
    make_activity_grid,
    make_weight_settings,
    make_voucher_rows,
)
from tierline import (
    GAME,
    VOUCHER,
    CatalogTable,
    DatabaseTable,
    Destinations,
    PublicationError,
    Run,
    SchemaError,
    Sources,
    Weights,
    run_segmentation,
)
from tierline.plans.brands import publish_brand_tiers
from tierline.plans.publication import WRITE_STEPS
from tierline.queries import staging
from tierline.schemas import ACTIVITY, MEMBER_TIERS, RANGE_LOG, WEIGHT_SETTINGS
from tierline.sources.files import Folder
from tierline.sources.member_files import History, Snapshots

EXPECTED_AFTER_ONE_RUN = [(subject, 5, 5, 1, 1) for subject in (1, 2, 3, 4)]
EXPECTED_AFTER_TWO_RUNS = [(subject, 5, 10, 2, 1) for subject in (1, 2, 3, 4)]
MARKERS = [
    "manifest.json",
    "history.started",
    "ranges.started",
    *(f"{step}.done" for step in WRITE_STEPS),
]


class SimulatedCrash(BaseException):
    """Aborts a run immediately to simulate a process crash."""


def cut_the_power(*_):
    raise SimulatedCrash


def make_sources(spark, rows) -> Sources:
    activity = CatalogTable(spark, f"activity_{uuid.uuid4().hex}")
    activity.append(spark.createDataFrame(rows, ACTIVITY))
    settings_df = spark.createDataFrame(make_weight_settings(WEIGHTS), WEIGHT_SETTINGS)
    return Sources(
        activity, staging.create_database_table(spark, "weights", settings_df)
    )


def snapshot_files(directory) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def sources(spark):
    return make_sources(spark, make_activity_grid())


@pytest.fixture
def destinations(spark, tmp_path):
    ranges = DatabaseTable(
        spark, staging.embedded_database(spark), f"ranges_{uuid.uuid4().hex}"
    )
    return Destinations.under(spark, str(tmp_path), ranges)


def test_files_ranges_and_returned_rows_come_from_same_fit(
    spark, sources, destinations
):
    report = run_segmentation(spark, sources, destinations, brand=5, shard=6)
    members = to_rows(report.members.select(MEMBER_TIERS.names))
    assert (report.done, report.pending, report.skipped) == (WRITE_STEPS, (), {})
    assert_same_rows(destinations.snapshots.read(), members)
    assert_same_rows(destinations.history.read(), members)
    assert (2, 5, 6, "16666-83333,3;83333-216666,1;216666-216666,1", 216666) in to_rows(
        destinations.ranges.read()
    )
    assert to_rows(destinations.totals.read()) == [
        ("6000.0000====440.0000====18500.0000====212.5000",)
    ]


def test_second_run_appends_history_and_preserves_unrelated_files(
    spark, sources, destinations, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    run_segmentation(spark, sources, destinations)
    first_run_files = snapshot_files(tmp_path / "history")
    run_segmentation(spark, sources, destinations)
    assert_same_rows(destinations.inventory(), EXPECTED_AFTER_TWO_RUNS)
    assert first_run_files.items() <= snapshot_files(tmp_path / "history").items()
    assert (tmp_path / "notes.txt").read_text() == "not ours"


@pytest.mark.parametrize("marker", MARKERS)
def test_retry_after_crash_before_marker_write_creates_no_duplicates(
    spark, sources, destinations, monkeypatch, marker
):
    run_segmentation(spark, sources, destinations)
    original_write_text = Folder.write_text

    def crash_on_marker_write(folder, name, text=""):
        if name == marker:
            raise SimulatedCrash
        original_write_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_text", crash_on_marker_write)
        run_segmentation(spark, sources, destinations, run_id="second")
    run_segmentation(spark, sources, destinations, run_id="second")
    assert_same_rows(destinations.inventory(), EXPECTED_AFTER_TWO_RUNS)


def test_append_ignores_uncommitted_files_from_failed_job(
    spark, sources, destinations, tmp_path
):
    run_segmentation(spark, sources, destinations, run_id="first")
    # Simulate the output of a completed task whose job failed before committing.
    uncommitted_dir = (
        tmp_path
        / "history/_temporary/0/task_202601010000_0001_m_000000/subject=2/run=first"
    )
    shutil.copytree(tmp_path / "snapshots/subject=2", uncommitted_dir)
    run_segmentation(spark, sources, destinations, run_id="second")
    assert_same_rows(destinations.inventory(), EXPECTED_AFTER_TWO_RUNS)


def test_publish_fails_when_staged_members_are_missing(
    spark, sources, destinations, tmp_path
):
    run_segmentation(
        spark, sources, destinations, run_id="first", stop_after="snapshots"
    )
    shutil.copytree(
        tmp_path / "runs/first",
        tmp_path / "runs/second",
        ignore=shutil.ignore_patterns("members-*"),
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Run(spark, destinations, "second").publish()


def test_restart_publishes_staged_fit_and_republishing_is_noop(
    spark, sources, destinations, tmp_path
):
    partial_report = run_segmentation(
        spark, sources, destinations, run_id="nightly", stop_after="history"
    )
    assert (partial_report.done, partial_report.pending) == (
        WRITE_STEPS[:2],
        WRITE_STEPS[2:],
    )

    changed_sources = make_sources(spark, make_voucher_rows(*range(9)))
    run_segmentation(spark, changed_sources, destinations, run_id="nightly")
    published_files = snapshot_files(tmp_path)
    Run(spark, destinations, "nightly").publish()
    assert snapshot_files(tmp_path) == published_files
    assert_same_rows(destinations.inventory(), EXPECTED_AFTER_ONE_RUN)


def test_failed_write_is_reported_and_does_not_block_other_writes(
    spark, sources, destinations
):
    unreachable = replace(
        destinations, ranges=DatabaseTable(spark, "jdbc:derby:memory:absent", "ranges")
    )
    with pytest.raises(PublicationError) as exc_info:
        run_segmentation(spark, sources, unreachable, run_id="nightly")
    report = exc_info.value.report
    assert report.done == ("snapshots", "history", "totals")
    assert report.pending == tuple(report.failed) == ("ranges",)
    Run(spark, destinations, "nightly").publish()
    assert_same_rows(destinations.inventory(), EXPECTED_AFTER_ONE_RUN)


def test_resuming_older_run_preserves_newer_snapshots_and_totals(
    spark, sources, destinations, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Snapshots, "replace", cut_the_power)
        run_segmentation(spark, sources, destinations, run_id="older")
    run_segmentation(
        spark,
        make_sources(spark, make_voucher_rows(*range(7))),
        destinations,
        run_id="newer",
    )
    assert Run(spark, destinations, "older").publish().done == WRITE_STEPS
    assert_same_rows(
        destinations.inventory(),
        [(2, 7, 12, 2, 1), *(row for row in EXPECTED_AFTER_ONE_RUN if row[0] != 2)],
    )
    assert to_rows(destinations.totals.read()) == [("2100.0000============",)]


def test_failed_write_leaves_previous_totals_readable(spark, destinations):
    destinations.totals.replace(spark.sql("SELECT 'old' AS value"))
    with pytest.raises(PySparkException, match="no new line"):
        destinations.totals.replace(
            spark.sql("SELECT CAST(raise_error('no new line') AS string) AS value")
        )
    assert to_rows(destinations.totals.read()) == [("old",)]


def test_skipped_subjects_are_reported_and_keep_their_snapshots(
    spark, sources, destinations
):
    run_segmentation(spark, sources, destinations)
    report = run_segmentation(
        spark,
        make_sources(spark, [*make_voucher_rows(*range(7)), ("m", 1, 1, 1, 0, 1)]),
        destinations,
    )
    assert report.skipped == {1: "no_rows", 3: "no_rows", 4: "too_few_members"}
    assert_same_rows(
        destinations.inventory(),
        [(2, 7, 12, 2, 1), *(row for row in EXPECTED_AFTER_ONE_RUN if row[0] != 2)],
    )


def test_single_subject_without_rows_publishes_nothing(spark, destinations, tmp_path):
    report = run_segmentation(
        spark,
        make_sources(spark, make_voucher_rows(1, 2, 3, 4, 5)),
        destinations,
        [GAME],
    )
    assert report.members.isEmpty() and report.done == ()
    assert [path.name for path in tmp_path.iterdir()] == ["runs"]


def test_invalid_schema_is_rejected_before_any_write(
    spark, sources, destinations, tmp_path
):
    with pytest.raises(SchemaError, match="name is missing"):
        run_segmentation(spark, Sources(sources.weights, sources.weights), destinations)
    assert not snapshot_files(tmp_path)


def test_run_id_rejects_path_traversal(spark, destinations):
    with pytest.raises(ValueError, match="run id"):
        Run(spark, destinations, "../other")


def test_range_append_leaves_id_unset_and_preserves_existing_rows(
    spark, sources, destinations
):
    existing_row = (7, None, None, None, "cut o", None)
    for table in (
        destinations.ranges,
        CatalogTable(spark, f"ranges_{uuid.uuid4().hex}"),
    ):
        table.append(spark.createDataFrame([existing_row], RANGE_LOG))
        run_segmentation(spark, sources, replace(destinations, ranges=table), [VOUCHER])
        new_row = (
            None,
            2,
            61,
            47,
            "16666-83333,3;83333-216666,1;216666-216666,1",
            216666,
        )
        assert_same_rows(table.read(), [existing_row, new_row])


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, "\x00", "a\x00b", "\n", " ", "name"]
    rows = [
        (name, None, -1, None, 0.1 + 0.2 * 10**-i, 2**63 - 1, 1, 2)
        for i, name in enumerate(names)
    ]
    members_df = spark.createDataFrame(rows, MEMBER_TIERS)
    Snapshots(spark, f"{tmp_path}/snapshots").replace(members_df)
    History(spark, f"{tmp_path}/history").append(members_df, "0123")
    assert Counter(
        to_rows(Snapshots(spark, f"{tmp_path}/snapshots").read())
    ) == Counter(rows)
    assert Counter(to_rows(History(spark, f"{tmp_path}/history").read())) == Counter(
        rows
    )

    csv_reader_names = []
    for path in (tmp_path / "snapshots" / "subject=2").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == MEMBER_TIERS.names
        csv_reader_names += [record[0] for record in records]
    assert sorted(csv_reader_names) == sorted(name or "" for name in names)


def test_brand_tiers_are_partitioned_and_ranges_logged_by_brand(
    spark, destinations, tmp_path
):
    rows = [
        ("m", card, brand, 1, 1, card)
        for brand, size in ((7, 5), (None, 6), (9, 4))
        for card in range(size)
    ]
    activity_df = spark.createDataFrame(rows, ACTIVITY)
    members_df = publish_brand_tiers(
        activity_df, Weights(WEIGHTS), str(tmp_path), destinations.ranges
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(members_df.columns), members_df
    )
    assert spark.read.parquet(f"{tmp_path}/classification=2/brandid=7").count() == 5
    assert_same_rows(
        destinations.ranges.read().select("brandid", "maximum"),
        [(7, 200000), (None, 166666)],
    )
