"""Small synthetic test snapshots with empty tables, edge cases or known traffic patterns."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import dump_name, hour_at

# Nine days covering a weekend and the start of daylight saving time in the test time zone.
START = datetime(2024, 3, 3, 20)
HOURS = 200

DOMAINS = ["en", "en.m", "en.m.m.b", "en.mu", "m", "m.m", "", "EN", 'q,"x', None]
PAGES = [
    *(
        "Home",
        "Alpha",
        "alpha",
        "",
        "\\N",
        "null",
        '"Open',
        '"Quoted"',
        "A\\B",
        "Köln,_Dom",
    ),
    *(
        "tab\there",
        " padded ",
        "two\nlines",
        "carriage\rreturn",
        "🦉",
        "～",
        "x" * 3000,
    ),
    *("Café", "Cafe\N{COMBINING ACUTE ACCENT}", "Caf%C3%A9", "caf%c3%a9"),
    *("100%", "%FF", "A+B", "A%20B", "%2541"),
    *(
        "Forum:Help",
        "Forum:",
        ":Lead",
        "Mars:_A_History",
        "a:b:c",
        "ΟΔΟΣ_Σ",
        "İzmir_İzmir",
        None,
    ),
    *(f"Tail_{number}" for number in range(30)),
]
MALFORMED_LINES = [
    "",
    "en short 1",
    "en a b 1 0",
    "en X 2147483648 0",
    f"{'d' * 21} X 1 0",
]

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_COLUMNS = {
    "main_page_view": dict(
        date=_INT, hour=_INT, domain=_TEXT, page=_TEXT, page_view_count=_INT
    ),
    "file_track": dict(file_name=_TEXT, date=_INT, hour=_INT),
    "blacklist_domains": dict(domain=_TEXT, page=_TEXT),
    "blacklist_lines": dict(line_id=_LONG, line=_TEXT),
    "dump_files": dict(file_name=_TEXT, published_at=_TIME),
    "dump_lines": dict(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "run_requests": dict(request_id=_LONG, requested_at=_TIME, conf=_TEXT),
    "report_files": dict(file_name=_TEXT, written_at=_TIME, size_bytes=_LONG),
}


def write_empty_snapshot(folder: Path) -> str:
    return _write_snapshot(folder, {})


def write_edge_case_snapshot(folder: Path) -> str:
    rng = random.Random(7)
    loaded_hours = [
        hour_at(n, START) for n in range(HOURS) if n not in (3, 4, 5, 6, 50, 171)
    ]
    blacklist = [("en", "Home")] * 2 + [
        (None, "Tail_1"),
        ("en", None),
        ("", ""),
        ("x", "y"),
    ]
    blacklist_lines = [
        "en Home",
        "de Tail_2",
        "de Tail_2",
        " \\N",
        "",
        "en\tAlpha",
        "en Alpha 1",
        "en 🦉",
    ]
    reports = [
        (f"{date}_{hour}.csv", rng.choice([0, 29, 30, 900]))
        for date, hour in loaded_hours[::3]
    ]
    reports += [("20240304_0.csv", 29), ("20240304_07.csv", 29), ("20240230_1.csv", 29)]
    return _write_snapshot(
        folder,
        {
            "main_page_view": _generate_fact_rows(rng),
            "file_track": [(dump_name(*hour), *hour) for hour in loaded_hours],
            "blacklist_domains": blacklist,
            "blacklist_lines": list(enumerate(blacklist_lines)),
            "run_requests": _generate_request_rows(),
            "report_files": [(name, START, size) for name, size in reports],
            **_generate_source_tables(rng),
        },
    )


def write_patterned_snapshot(folder: Path) -> str:
    """Write a snapshot with seasonal human traffic, flat bot traffic and some edge-case rows.

    Pages with human traffic follow one of three daily cycles, with lower volume on weekends.
    Their titles start with the peak hour of their cycle.
    """
    rng = np.random.default_rng(11)
    offsets = np.arange(HOURS + 20)
    hours = [hour_at(int(offset), START) for offset in offsets]
    weekly_factor = np.array(
        [0.6 if date in (20240303, 20240309, 20240310) else 1 for date, _ in hours]
    )
    rates = {("en", f"tools/{n}.php"): np.full(len(hours), 8 / n) for n in range(1, 61)}
    bot_entries = [f"{domain} {page}" for domain, page in rates]
    for n in range(1, 241):
        peak_hour = 8 * (n % 3)
        daily_factor = 1 + 0.8 * np.cos((offsets + START.hour - peak_hour) * np.pi / 12)
        rates[["en", ""][n % 2], f"{peak_hour}_Köln,_🦉_{n}"] = (
            3000 / n**2.2 * daily_factor * weekly_factor
        )
    rows = [
        (*hour, *page, int(count))
        for page, rate in rates.items()
        for hour, count in zip(hours, rng.poisson(rate + 0.02))
        if count
    ]
    invalid_rows = [
        (None, "A", 500),
        ("en", None, 500),
        ("en", "A", None),
        ("en", "A", -500),
    ]
    rows += rows[::97] + [(*hour, *row) for hour in hours for row in invalid_rows]
    return _write_snapshot(
        folder,
        {
            "main_page_view": rows,
            "file_track": [
                (dump_name(*hour), *hour) for hour in hours[:50] + hours[53:]
            ],
            "blacklist_lines": list(
                enumerate([*bot_entries, *bot_entries[:3], "", "no entry here"])
            ),
        },
    )


def _generate_fact_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for offset in set(range(HOURS)) - {4, 5, 60, 171}:
        hour = hour_at(offset, START)
        rows += [(*hour, "bot", "Steady", 150 + offset % 7)] * (offset % 41 != 0)
        for _ in range(90):
            domain = "en" if rng.random() < 0.6 else rng.choice(DOMAINS)
            count = rng.choice([1, 1, 1, 1, 2, 3, 120, 0, -4, None])
            rows += [(*hour, domain, rng.choice(PAGES), count)] * rng.choice(
                [1, 1, 1, 2]
            )
    return rows + [(*hour_at(30, START), "en", "Alpha", 2**31 - 1)] * 3


def _generate_source_tables(rng: random.Random) -> dict[str, list[tuple]]:
    pages = [
        page for page in PAGES if page is not None and not set(page) & set(" \r\n")
    ]

    def generate_valid_lines() -> list[str]:
        counts = ["1", "1", "+2", "007", "0", "-3", "2147483647"]
        domains = ["en", "en", "en", "", 'q,"x']
        return [
            " ".join(map(rng.choice, (domains, pages, counts, ["0"])))
            for _ in range(99)
        ]

    lines_by_offset = {
        3: generate_valid_lines(),
        4: generate_valid_lines() + MALFORMED_LINES,
        10: generate_valid_lines(),
        11: [],
        12: generate_valid_lines() + [""],
        50: ["en Home 5 0", "de Home 1 0"],
        HOURS: generate_valid_lines(),
        HOURS + 1: [],
        HOURS + 7: generate_valid_lines(),
    }
    lines_by_file = {
        dump_name(*hour_at(offset, START)): lines
        for offset, lines in lines_by_offset.items()
    }
    for name in (
        "pageviews-20240312-240000.gz",
        "pageviews-20240230-010000.gz",
        "notes.tmp",
    ):
        lines_by_file[name] = generate_valid_lines()
    publish_times = [
        START + timedelta(hours=HOURS + rng.uniform(-2, 9)) for _ in lines_by_file
    ]
    listing = list(zip(lines_by_file, publish_times))
    lines_by_file[dump_name(*hour_at(HOURS + 2, START))] = generate_valid_lines()
    lines = [
        (name, line) for name, content in lines_by_file.items() for line in content
    ]
    return {
        "dump_files": listing,
        "dump_lines": [(3 * n, *row) for n, row in enumerate(lines)],
    }


def _generate_request_rows() -> list[tuple]:
    fields = ("start_date", "start_hour", "end_date", "end_hour")
    ranges = [
        (20240303, 22, "20240304", "09"),
        (20240303, 22, "20240304", "09"),
        (20240305, 0, 20240311, 0),
        (20231230, 23, 20240301, 1),
        (20240305, 5, 20240305, 5),
        (20240306, 5, 20240305, 5),
        (20240230, 1, 20240301, 1),
        (20240305, 1, 20240305, 24),
    ]
    confs = [json.dumps(dict(zip(fields, values))) for values in ranges]
    confs += [None, "{}", "{}", "[]", '{"start_date":', '{"start_date": 20240305}']
    request_times = [
        START + timedelta(hours=HOURS + 8, minutes=59),
        datetime(2024, 3, 10, 2, 30),
    ]
    return [(100 - n, request_times[n % 2], conf) for n, conf in enumerate(confs)]


def _write_snapshot(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in _COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
