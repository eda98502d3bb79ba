"""Format and parse range strings: three semicolon-separated ``low-high,members`` segments, one per tier."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.subjects import TIERS

RANGE_FORMAT = "%d-%d,%d;%d-%d,%d;%d-%d,%d"

# Allow at most 18 digits so that a value, a sum of three or a difference of two cannot overflow a bigint.
_SEGMENT = "(-?[0-9]{1,18})-(-?[0-9]{1,18}),([0-9]{1,18})"
_RANGE = r"\A" + ";".join([_SEGMENT] * len(TIERS)) + r"\z"


def format_range_string(
    minimum: str, low_cut: str, high_cut: str, maximum: str, n1: str, n2: str, n3: str
) -> Column:
    """Format the bounds and member counts of the three tiers. Cut points are truncated toward zero."""
    low = f"CAST({low_cut} AS bigint)"
    high = f"CAST({high_cut} AS bigint)"
    format_args = [minimum, low, n1, low, high, n2, high, maximum, n3]
    return F.expr(f"format_string('{RANGE_FORMAT}', {', '.join(format_args)})")


def parse_range_string(range_col: str) -> Column:
    """Parse a range string into an array of nine integers, or null unless it has exactly three valid segments.

    A hyphen after a digit separates two bounds; any other hyphen is a minus sign.
    """
    return F.expr(
        f"CASE WHEN {range_col} RLIKE r'{_RANGE}' THEN CAST(split({range_col}, '[,;]|(?<=[0-9])-') AS array<bigint>) END"
    )
