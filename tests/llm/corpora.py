"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources.tables import small_table

# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = (
    "id row text_hash document digest score size copies rate target words kept found keys host first shard offset"
).split()


class TextGenerator(random.Random):
    """Seeded generator of reproducible synthetic text."""

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghjklmnpqrstvwz") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, word_count: int) -> str:
        return " ".join(self.words(word_count))

    def edited(self, text: str, replacement_count: int) -> str:
        """Return the text with ``replacement_count`` randomly chosen words replaced."""
        words = text.split(" ")
        for i in self.sample(range(len(words)), replacement_count):
            words[i] = self.word()
        return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns whose names collide with the operators' own."""
    parsed_schema = spark.createDataFrame([], schema).schema
    records = [dict(zip(parsed_schema.names, row)) for row in rows]
    return (
        small_table(spark, records, parsed_schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("x")))
    )


def check_and_drop_passthrough_columns(
    result: DataFrame, source: DataFrame
) -> list[tuple]:
    """Assert that a filter preserved the schema and passthrough columns, and return the rows without those columns."""
    assert result.dtypes == source.dtypes
    rows = result.collect()
    assert all(row[column] == "x" for row in rows for column in CLASHING_COLUMNS)
    return [tuple(row[: -len(CLASHING_COLUMNS)]) for row in rows]


def brute_force_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, set[Node]]:
    """Map each node to its connected component by naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
