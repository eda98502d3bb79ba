"""Resumable end-to-end segmentation run, from its sources to its four destinations.

No transaction spans files and a database, so a run first stages all of its output and then
publishes it with idempotent writes. Resuming requires only the run id: the staged fit is
published even if the sources have changed since.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.scores import lookup, share_score, assign_tier
from tierline.operators.joins import join_lookup, union_all
from tierline.operators.tiers import CUTS, format_totals_report
from tierline.operators.weights import Weights
from tierline.plans.segmentation import segment
from tierline.schemas import (
    ACTIVITY,
    DOUBLE,
    INT,
    RANGES,
    STRING,
    TIERS_WITH_CUTS,
    conform_to_schema,
    schema_of,
)
from tierline.sources.files import Folder
from tierline.sources.member_files import History, MemberStore, Snapshots, StagedMembers
from tierline.sources.tables import Table, empty_table, small_table
from tierline.sources.totals_file import TotalsFile
from tierline.subjects import PROGRAMME_BRAND, PROGRAMME_SHARD, SUBJECTS, Subject

log = logging.getLogger(__name__)

WRITE_STEPS = ("snapshots", "history", "ranges", "totals")
_MANIFEST = "manifest.json"
_STAGED_PREFIX = "members-"
_STATUS_SCHEMA = schema_of(classification=INT, status=STRING, total=DOUBLE)


@dataclass(frozen=True)
class Sources:
    """Input tables for a run: activity and weight settings."""

    activity: Table
    weights: Table


@dataclass(frozen=True)
class Destinations:
    """Output locations for a run. ``runs`` is the directory for each run's staged data and progress markers."""

    snapshots: Snapshots
    history: History
    ranges: Table
    totals: TotalsFile
    runs: str

    @classmethod
    def under(cls, spark: SparkSession, folder: str, ranges: Table) -> "Destinations":
        """Create destinations with all file outputs under one base directory."""
        return cls(
            Snapshots(spark, f"{folder}/snapshots"),
            History(spark, f"{folder}/history"),
            ranges,
            TotalsFile(spark, folder),
            f"{folder}/runs",
        )

    def inventory(self) -> DataFrame:
        """Return per-subject row counts for each destination, plus the line count of the totals report."""
        subject_ids = ", ".join(str(subject.id) for subject in SUBJECTS)
        dfs_by_kind = {
            "snapshot_rows": self.snapshots.read().select("classification"),
            "history_rows": self.history.read().select("classification"),
            "range_rows": self.ranges.read().selectExpr("acttype AS classification"),
            "totals_lines": self.totals.read().selectExpr(
                f"explode(array({subject_ids})) AS classification"
            ),
        }
        return (
            union_all(
                df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
            )
            .groupBy("classification")
            .agg(
                *(
                    F.expr(f"count_if(kind = '{kind}') AS {kind}")
                    for kind in dfs_by_kind
                )
            )
        )


def member_stores(spark: SparkSession, folder: str) -> list[MemberStore]:
    """List all staged and published stores of member data in a :meth:`Destinations.under` directory."""
    runs = [
        Folder(spark, f"{folder}/runs/{run_id}")
        for run_id in Folder(spark, f"{folder}/runs").names()
    ]
    staged = [
        f"{run.path}/{name}"
        for run in runs
        for name in run.names()
        if name.startswith(_STAGED_PREFIX)
    ]
    non_empty = [
        path
        for path in staged
        if any(name.endswith(".parquet") for name in Folder(spark, path).names())
    ]
    published = [
        Snapshots(spark, f"{folder}/snapshots"),
        History(spark, f"{folder}/history"),
    ]
    return [*(StagedMembers(spark, path) for path in non_empty), *published]


@dataclass(frozen=True)
class RunReport:
    """Result of a run.

    Attributes:
        members: The tiered members of the published fit, with their tier thresholds.
        skipped: The skip reason for each subject that could not be tiered.
        done, pending: The completed write steps, and those that will run on restart.
        failed: The exception raised by each write step that failed in this attempt.
    """

    run_id: str
    members: DataFrame
    skipped: Mapping[int, str]
    done: tuple[str, ...]
    pending: tuple[str, ...]
    failed: Mapping[str, Exception] = field(default_factory=dict)


class PublicationError(RuntimeError):
    """Raised when write steps fail. Restarting with the same run id retries only those steps."""

    def __init__(self, report: RunReport):
        super().__init__(
            f"Run {report.run_id} could not write: {', '.join(report.failed)}"
        )
        self.report = report


def new_run_id() -> str:
    """Generate a unique, time-sortable run id."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def run_segmentation(
    spark: SparkSession,
    sources: Sources,
    destinations: Destinations,
    subjects: Iterable[Subject] = SUBJECTS,
    run_id: str | None = None,
    method: str = "optimal",
    brand: int = PROGRAMME_BRAND,
    shard: int = PROGRAMME_SHARD,
    stop_after: str | None = None,
) -> RunReport:
    """Score, tier and publish ``subjects``, or resume the run if ``run_id`` is already staged.

    Snapshots and the totals report are overwritten; history and range rows are appended. The report
    covers all four subjects, so a run over a subset does not update it.

    Args:
        brand, shard: Labels for the range rows.
        stop_after: The last of ``WRITE_STEPS`` to run in this call, for example to inspect the files
            before the new ranges are published to the database.
    """
    run = Run(spark, destinations, run_id or new_run_id())
    if not run.is_staged():
        activity = conform_to_schema(sources.activity.read(), ACTIVITY)
        weights = Weights.from_settings(sources.weights.read(), subjects)
        run.stage(activity, weights, method, brand, shard)
    return run.publish(stop_after)


class Run:
    """Persisted state of a single run.

    Runs must not write to the same destinations concurrently. A run that completes after a newer
    one appends its history and range rows, but does not overwrite the newer snapshots and totals.
    """

    def __init__(self, spark: SparkSession, destinations: Destinations, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", run_id):
            raise ValueError(
                f"A run id consists of letters, digits, '-' and '_', unlike {run_id!r}"
            )
        self.spark = spark
        self.destinations = destinations
        self.run_id = run_id
        self._state = Folder(spark, f"{destinations.runs}/{run_id}")

    def is_staged(self) -> bool:
        return self._state.exists(_MANIFEST)

    def stage(
        self, activity: DataFrame, weights: Weights, method: str, brand: int, shard: int
    ) -> None:
        """Persist the member frequencies, fit the models and finally write a manifest of per-subject results.

        Scores and tiers are derived from a member's ``freq`` and the manifest, so members are stored only once.
        """
        members_dir = f"{_STAGED_PREFIX}{uuid.uuid4().hex}"

        def persist_freq(freq: DataFrame) -> DataFrame:
            freq.write.parquet(f"{self._state.path}/{members_dir}")
            return self.spark.read.schema(freq.schema).parquet(
                f"{self._state.path}/{members_dir}"
            )

        segmentation = segment(activity, weights, method, store=persist_freq)
        manifest = {
            "staged_at": datetime.now(UTC).isoformat(timespec="microseconds"),
            "members": members_dir,
            "member_schema": segmentation.freq.schema.toDDL(),
            "score_factors": [
                [subject.id, subject.scale, weights.score_weight(subject)]
                for subject in weights.subjects
            ],
            "subjects": [row.asDict() for row in segmentation.status().collect()],
            "ranges": [
                row.asDict() for row in segmentation.ranges(brand, shard).collect()
            ],
        }
        self._state.write_text(_MANIFEST, json.dumps(manifest, indent=1))
        log.info(
            "Run %s staged %d tiered subjects", self.run_id, len(manifest["ranges"])
        )

    def publish(self, stop_after: str | None = None) -> RunReport:
        """Run the pending write steps. A failed step does not block the others."""
        if stop_after not in (None, *WRITE_STEPS):
            raise ValueError(
                f"Unknown write {stop_after!r}; choose from {', '.join(WRITE_STEPS)}"
            )
        allowed = (
            WRITE_STEPS[: WRITE_STEPS.index(stop_after) + 1]
            if stop_after
            else WRITE_STEPS
        )
        skipped = {
            row["classification"]: row["status"]
            for row in self._manifest["subjects"]
            if row["status"] != "ok"
        }
        for subject_id, reason in skipped.items():
            log.warning("Run %s skips subject %s: %s", self.run_id, subject_id, reason)

        writers, failed = self._writes(), {}
        for step in (
            step for step in writers if step in allowed and not self._is_done(step)
        ):
            try:
                writers[step]()
            except Exception as error:
                log.error("Run %s could not write %s: %s", self.run_id, step, error)
                failed[step] = error
            else:
                self._state.write_text(f"{step}.done")
                log.info("Run %s wrote %s", self.run_id, step)

        done = tuple(filter(self._is_done, writers))
        pending = tuple(step for step in writers if step not in done)
        report = RunReport(self.run_id, self._members, skipped, done, pending, failed)
        if failed:
            raise PublicationError(report) from next(iter(failed.values()))
        return report

    def outcome(self) -> DataFrame:
        """Return each subject's ``status`` and ``total`` for this run, with current destination statistics.

        The statistics are ``snapshot_rows``, ``history_rows``, ``range_rows`` and the ``maximum`` score in
        the subject's snapshot. For a skipped subject, that snapshot still comes from an earlier run.
        """
        count_columns = ["snapshot_rows", "history_rows", "range_rows"]
        max_scores = (
            self.destinations.snapshots.read()
            .groupBy("classification")
            .agg(F.max("fraction").alias("maximum"))
        )
        status_df = small_table(self.spark, self._manifest["subjects"], _STATUS_SCHEMA)
        is_run_subject = F.col("classification").isin(
            [row["classification"] for row in self._manifest["subjects"]]
        )
        for stats_df in (self.destinations.inventory(), max_scores):
            status_df = join_lookup(
                status_df,
                stats_df.filter(is_run_subject),
                ["classification"],
                len(SUBJECTS),
                "left",
            )
        return status_df.fillna(0, count_columns).select(
            *_STATUS_SCHEMA.names, *count_columns, "maximum"
        )

    def _is_done(self, step: str) -> bool:
        return self._state.exists(f"{step}.done")

    @cached_property
    def _manifest(self) -> dict:
        if not self.is_staged():
            raise LookupError(f"Run {self.run_id} has not been staged")
        return json.loads(self._state.read_text(_MANIFEST))

    @cached_property
    def _members(self) -> DataFrame:
        if not self._manifest["ranges"]:
            return empty_table(self.spark, TIERS_WITH_CUTS)

        def lookup_by_subject(values: Iterable[tuple[int, float | None]]) -> Column:
            return lookup("classification", dict(values), "double")

        manifest = self._manifest
        subject_ids, *factors = zip(*manifest["score_factors"])
        thresholds = {
            cut: lookup_by_subject(
                (row["acttype"], row[cut]) for row in manifest["ranges"]
            )
            for cut in CUTS
        }
        total = lookup_by_subject(
            (row["classification"], row["total"]) for row in manifest["subjects"]
        )
        return (
            self.spark.read.schema(manifest["member_schema"])
            .parquet(f"{self._state.path}/{manifest['members']}")
            .filter(
                F.col("classification").isin(
                    [row["acttype"] for row in manifest["ranges"]]
                )
            )
            .withColumns(
                {"freq": F.expr("CAST(freq AS double)"), "total": total, **thresholds}
            )
            .withColumn(
                "fraction",
                share_score(
                    "freq",
                    "total",
                    *(
                        lookup_by_subject(zip(subject_ids, factor))
                        for factor in factors
                    ),
                ),
            )
            .withColumn("clu_category", assign_tier())
            .select(TIERS_WITH_CUTS.names)
        )

    def _writes(self) -> dict[str, Callable[[], None]]:
        writers = {}
        if self._manifest["ranges"]:
            writers.update(
                snapshots=self._write_snapshots,
                history=self._write_history,
                ranges=self._write_ranges,
            )
        if len(self._manifest["subjects"]) == len(SUBJECTS):
            writers.update(totals=self._write_totals)
        return writers

    def _write_snapshots(self) -> None:
        subject_ids = [
            row["acttype"]
            for row in self._manifest["ranges"]
            if self._claim(f"snapshot-{row['acttype']}")
        ]
        if subject_ids:
            self.destinations.snapshots.replace(
                self._members.filter(F.col("classification").isin(subject_ids))
            )

    def _claim(self, output: str) -> bool:
        """Record this run as the latest writer of ``output``, or return False if a run staged later has claimed it."""
        claims = Folder(self.spark, f"{self.destinations.runs}/_latest")
        staged_at = self._manifest.get("staged_at", "")
        if claims.exists(output) and claims.read_text(output) > staged_at:
            log.warning("Run %s leaves %s to a later run", self.run_id, output)
            return False
        claims.replace_text(output, staged_at)
        return True

    def _write_history(self) -> None:
        if self._state.exists("history.started"):
            self.destinations.history.rewrite_run(self._members, self.run_id)
        else:
            self._state.write_text("history.started")
            self.destinations.history.append(self._members, self.run_id)

    def _write_ranges(self) -> None:
        """Append the range rows in one transaction, unless an earlier attempt already committed them.

        The rows have no run id, so the run records a baseline count of identical rows before its
        first attempt. A higher count on retry means that the append was committed.
        """
        table = self.destinations.ranges
        records = self._manifest["ranges"]
        ranges_df = small_table(self.spark, records, RANGES)
        if not self._state.exists("ranges.started"):
            # An empty append creates the table if it does not exist, so that its rows can be counted.
            table.append(ranges_df.limit(0))
            self._state.write_text("ranges.started", str(self._count_own_ranges()))
        elif self._count_own_ranges() - int(
            self._state.read_text("ranges.started")
        ) >= len(records):
            return
        table.append(ranges_df.coalesce(1))

    def _count_own_ranges(self) -> int:
        row_keys = [
            " ".join(str(row[column]) for column in RANGES.names)
            for row in self._manifest["ranges"]
        ]
        max_scores = [row["maximum"] for row in self._manifest["ranges"]]
        # Push the first filter down so the database does most of the work; not all databases can compare long text.
        candidates_df = self.destinations.ranges.read().filter(
            F.col("maximum").isin(max_scores)
        )
        return candidates_df.filter(
            F.concat_ws(" ", *RANGES.names).isin(row_keys)
        ).count()

    def _write_totals(self) -> None:
        totals = small_table(self.spark, self._manifest["subjects"], _STATUS_SCHEMA)
        if self._claim("totals"):
            self.destinations.totals.replace(format_totals_report(totals.coalesce(1)))
