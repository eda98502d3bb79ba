"""Erase former members from published and staged files.

Only files that contain a matching card are rewritten, and each original is replaced only after its
rewrite is complete. An interrupted erasure therefore loses no other rows and can be completed by
rerunning it. No other run may write to the same files concurrently.
"""

import uuid
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierline.operators.joins import join_lookup
from tierline.schemas import CARDS, conform_to_schema
from tierline.sources.files import Folder
from tierline.sources.member_files import MemberStore
from tierline.workspace import materialise_and_count, materialise_measured

# Number of files rewritten per batch. Limits staging space and the size of the file name list.
_FILES_AT_ONCE = 10_000


def find_orphaned_cards(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each ``vipid`` in ``members`` that has no row in ``activity``, whether eligible for scoring or not."""
    return _distinct_cards(members).join(_distinct_cards(activity), "vipid", "anti")


def erase_cards(cards: DataFrame, stores: Iterable[MemberStore]) -> int:
    """Delete all rows whose ``vipid`` is in ``cards`` from ``stores`` and return the number deleted.

    Cards match regardless of name, brand or company. Rows with a null ``vipid`` are kept, and scores
    are not recomputed. ``cards`` can be of any size; nulls and duplicates in it are ignored.
    """
    cards, card_count = materialise_and_count(_distinct_cards(cards))
    return sum(
        _erase_from(store, cards, card_count)
        for store in stores
        if card_count and Folder(store.spark, store.path).exists()
    )


def _distinct_cards(rows: DataFrame) -> DataFrame:
    return conform_to_schema(rows, CARDS).filter("vipid IS NOT NULL").distinct()


def _erase_from(store: MemberStore, cards: DataFrame, size: int) -> int:
    rows = store.read_with_files()
    matched_rows = join_lookup(
        rows.select("file", "vipid").filter("vipid IS NOT NULL"),
        cards,
        ["vipid"],
        size,
        "semi",
    )
    affected_files, metrics = materialise_measured(
        matched_rows.groupBy("file").count(), erased="sum(`count`)"
    )
    staging_key = F.sha2("file", 256).alias("draft")
    for file_batch in batched(
        affected_files.select("file", staging_key).toLocalIterator(), _FILES_AT_ONCE
    ):
        batch_rows = (
            rows.filter(F.col("file").isin([entry.file for entry in file_batch]))
            .select("*", staging_key)
            .drop("file")
        )
        _replace_files(
            store, file_batch, join_lookup(batch_rows, cards, ["vipid"], size, "anti")
        )
    return metrics["erased"] or 0


def _replace_files(
    store: MemberStore, files: Sequence[Row], retained_rows: DataFrame
) -> None:
    """Rewrite each file with the ``retained_rows`` that match its ``draft`` key, or with zero rows if none match."""
    # Readers skip a folder whose name starts with an underscore.
    folder = Folder(store.spark, store.path)
    staging_dir = f"_erasure-{uuid.uuid4().hex}"

    def find_part_file(subdir: str) -> str | None:
        file_names = Folder(
            store.spark, f"{folder.path}/{staging_dir}/{subdir}"
        ).names()
        return next(
            (
                f"{staging_dir}/{subdir}/{name}"
                for name in file_names
                if name.startswith("part-")
            ),
            None,
        )

    try:
        writer = retained_rows.repartition(len(files), "draft").write.partitionBy(
            "draft"
        )
        store.save(
            writer.option("maxRecordsPerFile", 0), f"{folder.path}/{staging_dir}/rows"
        )
        store.save(
            retained_rows.drop("draft").limit(0).write,
            f"{folder.path}/{staging_dir}/empty",
        )
        empty_file_bytes = folder.read_bytes(find_part_file("empty"))
        for file, staging_key in files:
            if staged_file := find_part_file(f"rows/draft={staging_key}"):
                folder.replace(staged_file, folder.name_of(file))
            else:
                folder.replace_bytes(folder.name_of(file), empty_file_bytes)
    finally:
        folder.remove(staging_dir)
