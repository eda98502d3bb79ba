"""Resolve scoring weights from a settings table that may have missing or duplicate entries."""

import json
import logging
import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

from tierline.functions.scores import lookup, scaled_share, share_score
from tierline.schemas import WEIGHT_SETTINGS, WEIGHTS, conform_to_schema
from tierline.subjects import SUBJECTS, Subject

log = logging.getLogger(__name__)

# Maximum decimal precision is 38. A count uses up to 19 digits, leaving 18 places for a weight in an exact product.
_DIGITS, _MOST_PLACES = 38, 18
# Digits reserved for summed counts, so that sums do not overflow at the largest weight.
_COUNT_SUM_DIGITS = 14


def resolve_weights(
    settings: DataFrame, subjects: Iterable[Subject] = SUBJECTS, oldest: bool = False
) -> DataFrame:
    """Return one row per required ``(subject, type)`` key, with its ``weight`` and ``source_rows`` count.

    Duplicates resolve to the entry with the highest ``id``, or the lowest if ``oldest`` is set.
    Missing keys default to 0. The weight is null (invalid) if any entry for the key is null or
    non-finite, or if entries conflict and the table has no ``id`` column to order them by.
    """
    if "id" in (column.lower() for column in settings.columns):
        entries = conform_to_schema(settings, WEIGHT_SETTINGS)
        weight_expr = "min_by(weight, id)" if oldest else "max_by(weight, id)"
    else:
        entries = conform_to_schema(settings, WEIGHTS)
        weight_expr = "if(min(weight) = max(weight), min(weight), NULL)"

    pairs = ", ".join(
        f"({subject.id}, {weight_type})"
        for subject in subjects
        for weight_type in subject.weight_types
    )
    required_keys = settings.sparkSession.sql(
        f"SELECT *, true AS needed FROM VALUES {pairs} AS pairs(subject, type)"
    )
    return (
        entries.unionByName(required_keys, allowMissingColumns=True)
        .groupBy("subject", "type")
        .agg(
            F.expr("any(needed) AS needed"),
            F.expr("count_if(needed IS NULL) AS source_rows"),
            F.expr("count_if(abs(weight) < double('inf')) AS finite_rows"),
            F.expr(f"{weight_expr} AS winner"),
        )
        .filter("needed")
        .selectExpr(
            "subject",
            "type",
            "CASE WHEN source_rows = 0 THEN 0d WHEN finite_rows = source_rows THEN winner END AS weight",
            "source_rows",
        )
    )


@dataclass(frozen=True)
class Weights:
    """The subjects of a run and their weights, keyed by ``(subject, type)``.

    The subjects reference only a few weights, so they are inlined into query plans as literals to
    avoid a join. Missing keys default to 0, and ``None`` marks an invalid weight.
    """

    values: Mapping[tuple[int, int], float | None]
    subjects: tuple[Subject, ...] = SUBJECTS

    @classmethod
    def from_settings(
        cls,
        settings: DataFrame,
        subjects: Iterable[Subject] = SUBJECTS,
        oldest: bool = False,
    ) -> "Weights":
        """Load weights with a single read of the settings table; see :func:`resolve_weights`."""
        subjects = tuple(subjects)
        resolved = resolve_weights(settings, subjects, oldest).collect()
        return cls({(row.subject, row.type): row.weight for row in resolved}, subjects)

    @classmethod
    def from_json(cls, text: str, subjects: Iterable[Subject] = SUBJECTS) -> "Weights":
        return cls(
            {
                (subject_id, weight_type): weight
                for subject_id, weight_type, weight in json.loads(text)
            },
            tuple(subjects),
        )

    def to_json(self) -> str:
        return json.dumps([[*key, weight] for key, weight in self.values.items()])

    def weight(self, subject: Subject, weight_type: int | None) -> float | None:
        """Return the subject's weight for ``weight_type``, or 1 if ``weight_type`` is ``None``."""
        return (
            1.0
            if weight_type is None
            else self.values.get((subject.id, weight_type), 0.0)
        )

    def score_weight(self, subject: Subject) -> float | None:
        """Return the multiplier applied to the subject's scores."""
        return self.weight(subject, subject.score_weight_type)

    def row_weights(self, subject: Subject) -> dict[int, float | None]:
        """Return the weight for each of the subject's activity codes."""
        return {
            code: self.weight(subject, weight_type)
            for code, weight_type in subject.codes.items()
        }

    @property
    def weighable(self) -> list[Subject]:
        """The subjects whose row weights are all valid."""
        return [
            subject
            for subject in self.subjects
            if None not in self.row_weights(subject).values()
        ]

    @property
    def scorable(self) -> list[Subject]:
        """The subjects whose row weights and score weight are all valid."""
        return [
            subject
            for subject in self.weighable
            if self.score_weight(subject) is not None
        ]

    @property
    def code_weights(self) -> dict[int, float]:
        """Weights by activity code, for all subjects with valid row weights."""
        return {
            code: weight
            for subject in self.weighable
            for code, weight in self.row_weights(subject).items()
        }

    @cached_property
    def sum_type(self) -> DataType:
        """The data type that makes sums of weighted values exact, and therefore order-independent.

        This is double for weights such as 0.25, and decimal for weights such as 0.1. If no single
        decimal type fits all weights, such as 1e-30 and 1, it falls back to double and logs a warning.
        """
        weights = self.code_weights.values()
        if _is_exact_in_binary(weights):
            return DoubleType()
        if decimal_scale := _decimal_places(weights):
            return DecimalType(_DIGITS, decimal_scale)
        log.warning(
            "Weights %s span too many digits; the last digits of sums can vary",
            sorted(set(weights)),
        )
        return DoubleType()

    def row_value(self) -> Column:
        """Return ``count`` times the ``acttype`` weight as ``sum_type``; null for subjects with invalid row weights."""
        sum_type = self.sum_type.simpleString()
        branches = [
            f"WHEN {code} THEN CAST({self._product(weight, subject.decimals)} AS {sum_type})"
            for subject in self.weighable
            for code, weight in self.row_weights(subject).items()
        ]
        return F.expr(
            f"CASE acttype {' '.join(branches)} END"
            if branches
            else f"CAST(NULL AS {sum_type})"
        )

    def _product(self, weight: float, decimals: int | None) -> str:
        """Build the SQL expression for ``count`` times ``weight``.

        Each weight literal has its own precision, so a large weight does not reduce the scale of the others.
        """
        if isinstance(self.sum_type, DecimalType):
            product = f"CAST(`count` AS decimal(19, 0)) * {Decimal(str(round(weight, self.sum_type.scale))):f}BD"
        else:
            product = f"CAST(`count` AS double) * {weight!r}d"
        return (
            product
            if decimals is None or _is_exact_in_binary([weight], decimals)
            else f"round({product}, {decimals})"
        )

    def score(
        self,
        freq_col: str = "freq",
        total_col: str = "total",
        scale: Column | None = None,
    ) -> Column:
        """Return the score of ``freq_col`` in the row's ``classification``. ``scale`` overrides the subject's scale."""
        default_scale, score_weight = self._score_factors()
        return share_score(
            freq_col, total_col, default_scale if scale is None else scale, score_weight
        )

    def score_overflows(self, freq_col: str, total_col: str = "total") -> Column:
        """Return a predicate that is true if the score of ``freq_col`` overflows a bigint."""
        return F.abs(
            scaled_share(freq_col, total_col, *self._score_factors())
        ) >= float(2**63)

    def _score_factors(self) -> tuple[Column, Column]:
        scales = {subject.id: subject.scale for subject in self.subjects}
        score_weights = {
            subject.id: self.score_weight(subject) for subject in self.subjects
        }
        return lookup("classification", scales, "double"), lookup(
            "classification", score_weights, "double"
        )

    def is_scorable(self) -> Column:
        """Return a predicate that is true if all weights for the row's ``classification`` are valid."""
        unscorable_ids = [
            subject.id for subject in self.subjects if subject not in self.scorable
        ]
        return (
            ~F.col("classification").isin(unscorable_ids)
            if unscorable_ids
            else F.lit(True)
        )


def _is_exact_in_binary(weights: Iterable[float], fractional_bits: int = 10) -> bool:
    """Return whether all weights are exact in ``fractional_bits`` binary places, and so in as many decimal places."""
    return all(weight % 2**-fractional_bits == 0 for weight in weights)


def _decimal_places(weights: Collection[float]) -> int | None:
    """Return a decimal scale that fits the weighted sums for all weights, or ``None`` if there is none."""
    decimal_weights = [Decimal(str(weight)) for weight in weights]
    integer_digits = max(0, *(number.adjusted() + 1 for number in decimal_weights))
    required_scale = max(-number.as_tuple().exponent for number in decimal_weights)
    scale = min(
        required_scale, _MOST_PLACES, _DIGITS - _COUNT_SUM_DIGITS - integer_digits
    )
    fits = scale > 0 and all(
        math.isclose(round(weight, scale), weight, rel_tol=1e-13) for weight in weights
    )
    return scale if fits else None
