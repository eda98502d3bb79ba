"""Small test datasets. All names, card numbers and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierline import schemas

TABLES = {
    "member_activity": schemas.TIMED_ACTIVITY,
    "weight_config": schemas.WEIGHT_SETTINGS,
    "activity_drops": schemas.FILE_LINES,
    "tier_history": schemas.TIER_HISTORY,
    "history_lines": schemas.FILE_LINES,
    "range_log": schemas.RANGE_LOG,
}

# Weights differ within each subject so tests catch an activity code mapped to the wrong weight.
WEIGHTS = {
    (1, 1): 0.75,
    (1, 2): 1.25,
    (2, 1): 0.5,
    (3, 1): 0.25,
    (4, 1): 2.0,
    (4, 2): 1.5,
    (4, 3): 0.75,
    (4, 4): 0.5,
    (4, 5): 0.25,
}

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "null",
        "NULL",
        "\\N",
        "ann",
        "Ann",
        " ann ",
        "007",
        "#1",
        "x" * 5000,
    ),
    *(
        "a,b",
        '"',
        '""',
        'say "hi", ',
        "back\\",
        '\\"',
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
        "\r",
    ),
    *("\u00e9", "e\u0301", "\ufeffmark", "\uffee", "小满🍑", "🍑"),
]


def write(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_weight_settings(weights: dict) -> list[tuple]:
    return [(100 + i, *key, weight) for i, (key, weight) in enumerate(weights.items())]


def make_activity_grid() -> list[tuple]:
    """Build one row per activity code (0-12) for five members, so each member is a cluster centre."""
    return [
        (f"m{card}", card, 61, 1, code, card**2 + code)
        for card in range(1, 6)
        for code in range(13)
    ]


def make_voucher_rows(*counts: int) -> list[tuple]:
    """Build one voucher row per count, each for a different member."""
    return [(f"m{card}", card, 61, 1, 1, count) for card, count in enumerate(counts)]


def make_unscorable_dataset() -> dict[str, list[tuple]]:
    """Build one subject per unscorable case: invalid weight, zero total, too few members and constant values."""
    rng = random.Random(11)
    load_times = [datetime(2025, 3, 9, 2), datetime(2025, 5, 1)]
    rows = [
        *((f"m{card}", card, 61, 1, 9, card) for card in range(7)),
        *make_voucher_rows(5, -5, 3, -3, 0, 0),
        *((f"m{card}", card, 61, 1, 7, card + 1) for card in range(4)),
        *((f"m{card}", card, 61, 1, 0, 2) for card in range(30)),
    ]
    return {
        "member_activity": [
            (*row, load_time, load_time) for row in rows for load_time in load_times
        ],
        "weight_config": [
            (1, 1, 2, float("nan")),
            (2, 1, 1, float("-inf")),
            *make_weight_settings(WEIGHTS),
        ],
        "tier_history": _make_tier_history(rng, _members(rng)[:10]),
        "range_log": [(1, 4, 61, 47, "0-5,1;5-5,0;5-9,1", 9)],
    }


def make_empty_dataset() -> dict[str, list[tuple]]:
    return {}


DELIVERED_LINES = [
    "ann\t3\t61\t1\t1\t40\t2026-01-02 03:04:05",
    " new \t-007\t0\t-0\t9\t-2\t2024-02-29 23:59:59",
    "\t3000000000\t2147483647\t-2147483648\t10\t0\t2025-03-09 02:30:00",
    "\\N\t\\N\t\\N\t\\N\t\\N\t\\N\t\\N",
    '"a"\\\t1\t1\t1\t4\t3\t\\N',
    "",
    "name\tvipid\tbrandid\tcopid\tacttype\tcount\tact_time",
    "a\t1\t1\t1\t1\t1",
    "a\t1\t1\t1\t1\t1\t2026-01-01 00:00:00\t",
    *(
        f"a\t1\t{number}\t1\t1\t1\tnever"
        for number in ("", " 1", "1 ", "+1", "1.0", "３", "2147483648", "1\n", "-")
    ),
    "a\t9223372036854775808\t1\t1\t1\t1\t\\N",
    *(
        f"a\t1\t1\t1\t1\t1\t{timestamp}"
        for timestamp in (
            *(
                "",
                "2026-01-01",
                "2026-1-01 00:00:00",
                "2026-01-01T00:00:00",
                "2026-01-01 00:00:00\n",
            ),
            *(
                "2026-02-29 00:00:00",
                "2026-13-01 00:00:00",
                "2026-01-01 24:00:00",
                "2026-01-01 23:59:60",
            ),
            *("0000-01-01 00:00:00", "2026-01-01 00:00:00.0", " 2026-01-01 00:00:00"),
        )
    ),
]


def format_csv_record(*fields: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _members(rng: random.Random) -> list[tuple]:
    keys = [
        (
            name,
            rng.choice([None, *range(20)]),
            rng.choice([None, 5, 61, 61]),
            rng.choice([None, 1, 5]),
        )
        for name in EDGE_CASE_NAMES * 3
    ]
    return list(
        dict.fromkeys(
            [
                *keys,
                (None, None, None, None),
                (None, None, 5, None),
                (None, None, None, 5),
            ]
        )
    )


def _make_activity_rows(
    rng: random.Random, members: list[tuple], min_rows: int
) -> list[tuple]:
    rows = []
    while len(rows) < min_rows:
        load_time = datetime(
            2025, rng.choice([1, 3, 4, 5]), rng.randint(1, 30), rng.choice([0, 2, 23])
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 72, 73, 900, -30]), seconds=rng.choice([0, 0, 1])
        )
        implausible_times = [
            datetime(1970, 1, 1),
            datetime(1, 1, 1),
            datetime(1582, 10, 10),
            datetime.max,
        ]
        event_time = rng.choice([None, *implausible_times, *[load_time - delay] * 40])
        count = rng.choice([None, 0, -3, 1, 1, 2, 3, 5, 8, 40])
        row = (
            *rng.choice(members),
            rng.choice([None, *range(-1, 13)]),
            count,
            event_time,
        )
        rows += [
            (*row, load_time + timedelta(hours=offset))
            for offset in rng.choice([[0]] * 8 + [[0, 0], [0, 40]])
        ]
    return rows


def _make_tier_history(rng: random.Random, members: list[tuple]) -> list[tuple]:
    runs_by_subject = {
        1: [2, 3, 7],
        2: [2, 3, 5, 7, 8, 11],
        3: [5],
        4: [3, 5, 8, 11],
        9: [11, 12],
    }
    rows = [
        (
            run_id,
            *member,
            rng.randint(-8, 80) / 4,
            rng.randint(-50, 900),
            rng.choice([1, 1, 1, 2, 3]),
            subject,
        )
        for subject, run_ids in runs_by_subject.items()
        for run_id in run_ids
        for member in [*members, ("left", 99, 61, 1)]
        if rng.random() < 0.8
    ]
    return rows + [row for row in rows if (row[0], row[-1]) in {(3, 2), (11, 4)}]


def _assign_line_ids(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Randomly assign each line one of three files and a unique id drawn from dense and sparse ranges."""
    ids = rng.sample(
        [*range(-60, 60), *range(-(10**6) + 1, 10**6, 9000), 2**63 - 1, -(2**63)],
        len(lines),
    )
    return [
        (line_id, rng.choice(["a/x.txt", "A/x.txt", ""]), line)
        for line_id, line in zip(ids, lines)
    ]


def _make_range_log(rng: random.Random) -> list[tuple]:
    def make_packed_ranges() -> str | None:
        lowest, low, high, highest = sorted(
            rng.randint(-20_000, 90_000) for _ in range(4)
        )
        valid = f"{lowest}-{low},7;{low}-{high},0;{high}-{highest},{rng.randint(0, 9)}"
        malformed = [
            None,
            "",
            f" {valid}",
            f"{valid}\n",
            f"{valid};0-0,0",
            valid[:-2],
            valid.replace(";", "；"),
        ]
        edge_cases = [
            "-9--2,4;-02--0,1;0-0,1",
            "1-2,3;4-5,6;5-8,9",
            f"1-2,3;2-5,6;5-{'9' * 19},9",
            "1-2,-3;2-5,6;5-8,9",
        ]
        return rng.choice([valid] * 12 + malformed + edge_cases)

    keys = [
        (subject, brand, shard)
        for subject in (None, 1, 2, 4)
        for brand in (None, 61)
        for shard in (3, 47)
    ]
    return [
        (row_id, *rng.choice(keys), make_packed_ranges(), rng.choice([None, 9]))
        for row_id in rng.sample(range(999), 120)
    ]
