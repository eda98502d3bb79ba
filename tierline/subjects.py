"""The four activity categories (subjects) that members are scored on, and their scoring parameters."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Subject:
    """An activity category. Its ``id`` is the ``classification`` column in every output.

    Attributes:
        codes: Maps each eligible activity code to the weight type applied to its rows.
            Codes without a weight type have a weight of 1.
        scale: The score of a member who accounts for the subject's entire total.
        score_weight_type: The weight type applied to the score instead of to individual rows.
        decimals: The number of decimal places that each weighted value is rounded to.
        report_factor: The multiplier applied to the subject's total in the totals report.
    """

    id: int
    name: str
    codes: Mapping[int, int | None] = field(hash=False)
    scale: int
    score_weight_type: int | None = None
    decimals: int | None = None
    report_factor: int = 1

    @property
    def weight_types(self) -> list[int]:
        """The weight types that this subject requires from the weight settings."""
        return sorted({*self.codes.values(), self.score_weight_type} - {None})


# The scoring rules of the loyalty programme.
REVIEW = Subject(1, "review", {9: 1, 11: 2}, scale=10_000_000, decimals=10)
VOUCHER = Subject(
    2, "voucher", {1: None}, scale=1_000_000, score_weight_type=1, report_factor=100
)
PROFILE = Subject(
    3,
    "profile",
    {7: None, 8: None},
    scale=1_000_000,
    score_weight_type=1,
    report_factor=100,
)
GAME = Subject(4, "game", {0: None, 2: 5, 3: 4, 4: 1, 5: 2, 6: 3}, scale=10_000_000)

SUBJECTS = (REVIEW, VOUCHER, PROFILE, GAME)

# Each subject has five cluster centres; the third and fifth smallest are the cut points between its three tiers.
NUM_CLUSTERS = 5
CUT_POSITIONS = (3, 5)
TIERS = (1, 2, 3)

# Labels written to the range rows of the all-brands run. They are not used as filters.
PROGRAMME_BRAND = 61
PROGRAMME_SHARD = 47

# Field order and delimiter of the totals report.
REPORT_ORDER = (VOUCHER, GAME, PROFILE, REVIEW)
REPORT_SEPARATOR = "===="
