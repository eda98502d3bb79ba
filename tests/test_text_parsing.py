"""Fuzz tests that compare the Spark parsing expressions with pure-Python reference parsers.

All input lines are synthetic and deliberately corrupted.
"""

import math
import random
from datetime import datetime

from tests.comparing import assert_same_rows
from tests.datasets import EDGE_CASE_NAMES
from tierline.operators.range_log import unpack_ranges
from tierline.schemas import FILE_LINES, RANGE_LOG

NAMES = [name for name in EDGE_CASE_NAMES if len(name or "") < 20]
DIGITS = set("0123456789")


def corrupt_line(rng: random.Random, line: str) -> str:
    """Return the line with up to two random insertions, replacements or deletions."""
    for _ in range(rng.choice([0, 1, 1, 2])):
        position = rng.randint(0, len(line))
        noise = rng.choice(["", "", ".0", '""', "\\N", *'0019-+.e,;:" \t\r\n\\٣\x00'])
        line = line[:position] + noise + line[position + rng.randint(0, 1) :]
    return line


def parse_integer(text: str, bits: int) -> int:
    if not set(text.removeprefix("-")) <= DIGITS or not -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        raise ValueError(text)
    return int(text)


def sample_integer(rng: random.Random, bits: int) -> int:
    return rng.choice([0, 7, -61, 100, 2 ** (bits - 1) - 1, -(2 ** (bits - 1))])


def parse_delivery(line: str) -> tuple:
    fields = [None if field == "\\N" else field for field in line.split("\t")]
    status = "bad_fields"
    try:
        name, vipid, brandid, copid, acttype, count, raw_time = fields
        status = "bad_number"
        integer_fields = zip(
            [vipid, brandid, copid, acttype, count], [64, 32, 32, 32, 64]
        )
        numbers = [
            None if text is None else parse_integer(text, bits)
            for text, bits in integer_fields
        ]
        status = "bad_time"
        timestamp = (
            None
            if raw_time is None
            else datetime.strptime(raw_time, "%Y-%m-%d %H:%M:%S")
        )
        if raw_time is None or str(timestamp) == raw_time:
            return "ok", name, *numbers, timestamp
    except ValueError:
        pass
    return status, *[None] * 7


def parse_csv_fields(line: str) -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, character = (
                ("closed", "") if character == '"' else (state, character)
            )
        elif character == ",":
            state, character = "start", ""
            fields.append("")
        elif character == '"' and state in ("start", "closed"):
            state, character = "quoted", "" if state == "start" else '"'
        elif state == "closed" or character in '"\r\n':
            raise ValueError(line)
        else:
            state = "plain"
        fields[-1] += character
    if state == "quoted":
        raise ValueError(line)
    return fields


def parse_record(line: str) -> tuple:
    def parse_int_field(text, bits):
        return parse_integer(text.removesuffix(".0"), bits)

    try:
        index, name, vipid, brandid, copid, freq, fraction, tier, subject = (
            parse_csv_fields(line)
        )
        parse_int_field(index, 64)
        ids = [
            parse_int_field(text, bits) if text else None
            for text, bits in zip([vipid, brandid, copid], [64, 32, 32])
        ]
        if set(freq) <= DIGITS | set("+-.eE") and math.isfinite(float(freq)):
            return (
                True,
                name or None,
                *ids,
                float(freq),
                parse_int_field(fraction, 64),
                parse_int_field(tier, 32),
                parse_int_field(subject, 32),
            )
    except ValueError:
        pass
    return False, *[None] * 8


def parse_ranges(range_string: str) -> list[tuple]:
    def parse_number(text):
        return parse_integer(text if len(text.removeprefix("-")) <= 18 else "", 64)

    try:
        tiers = []
        for segment in range_string.split(";"):
            bounds, member_count = segment.split(",")
            dash = bounds.index("-", 1)
            tiers.append(
                (
                    parse_number(bounds[:dash]),
                    parse_number(bounds[dash + 1 :]),
                    parse_number(member_count.replace("-", "?")),
                )
            )
        first, second, third = tiers
    except ValueError:
        return []
    return tiers if (first[1], second[1]) == (second[0], third[0]) else []


def test_unpack_ranges_matches_reference_parser(spark):
    rng = random.Random(3)

    def make_range_string():
        bounds = [rng.choice([0, 5, -5, 10**18 - 1, 1 - 10**18]) for _ in range(4)]
        return ";".join(
            f"{bounds[tier]}-{bounds[tier + 1]},{abs(rng.choice(bounds))}"
            for tier in range(3)
        )

    log_rows = [
        (row_id, 1, 61, 47, corrupt_line(rng, make_range_string()), 0)
        for row_id in range(20_000)
    ]
    unpacked_df = unpack_ranges(spark.createDataFrame(log_rows, RANGE_LOG)).select(
        "id", "tier", "low", "high", "members"
    )
    assert_same_rows(
        unpacked_df,
        [
            (row[0], n, *tier)
            for row in log_rows
            for n, tier in enumerate(parse_ranges(row[4]), 1)
        ],
    )
