"""Generators for small tables with many edge cases. All values, including the corrupt text, are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

NAN, INF = math.nan, math.inf
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-1-5",
    "0000-01-01",
    "05/01/2024",
    " 2024-01-05",
    "２０２４-01-05",
    "2024",
]
_EDGE_CASE_DATES = [
    "2024-02-29T23:59",
    "2024-01-155",
    "0001-01-01",
    "9999-12-31",
    "1970-01-01",
    "1582-10-10",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "sale_transactions": _sales(rng),
        "upload_lines": _generate_uploads(rng),
        "survey_downloads": _generate_downloads(rng),
        "landing_lines": _generate_landed_lines(rng),
        "monthly_figures": _generate_figures(rng),
        "series_tree": _build_hierarchy(),
        "topic_messages": _generate_messages(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _sales(rng: random.Random) -> list[tuple]:
    categories = [
        None,
        "",
        " ",
        "toys",
        "TOYS\t",
        "Café",
        "Café",
        "é" * 32,
        "é" * 32 + "x",
        "😀",
        "￮",
    ]
    rows = []
    for sale_id in range(1500):
        day = date(2022, 1, 1) + timedelta(days=rng.randrange(1460))
        uploaded_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
            days=rng.choice([-2, 1, 1, 6, 40])
        )
        rows.append(
            (
                _maybe_edge_case(
                    rng, sale_id, [None, 7, 7, 8, -(2**63), 2**63 - 1, 2**40], 0.4
                ),
                _maybe_edge_case(
                    rng,
                    rng.choice(["Red Kite", "Blue Kite 2", "Tea Pot"]),
                    [None, "", "😀", f"Rare {sale_id}"],
                ),
                _maybe_edge_case(
                    rng, rng.choice(["Toys", "Bath, Body"]), categories, 0.3
                ),
                _maybe_edge_case(rng, rng.randint(1, 5), [None, 0, -1, -3, 500]),
                _maybe_edge_case(
                    rng,
                    rng.choice([1.99, 2.5, 9.95]),
                    [None, 0.0, -0.0, -2.5, 0.1, 995.0],
                ),
                _maybe_edge_case(
                    rng, day.isoformat(), _INVALID_DATES + _EDGE_CASE_DATES
                ),
                uploaded_at - timedelta(microseconds=rng.randrange(2)),
            )
        )
    fixed_time = datetime(2025, 12, 1, tzinfo=UTC)
    rows += [
        (9000, "Kite", "Endless", 1, price, "2024-03-01", fixed_time)
        for price in (NAN, INF, -INF, 1.0, None)
    ]
    rows += [
        (
            None,
            "Kite",
            "Infinite",
            2,
            INF,
            "2024-03-01",
            datetime(1969, 12, 31, 23, tzinfo=UTC),
        )
    ]
    offsetting_sales = [(1, 0.1), (1, 0.2), (-1, 0.3)]
    rows += [
        (None, "Dust", "Dust", quantity, price, "2024-03-01", fixed_time)
        for quantity, price in offsetting_sales
    ]
    rows += [(None, "Bulk", "Bulk", INT_MAX, 0.0, "2024-03-01", fixed_time)] * 3
    return rows + rows[:100]


def _generate_uploads(rng: random.Random) -> list[tuple]:
    edge_cases = {
        "id": ["+2", "9223372036854775807", "9223372036854775808", " 3", "٣"],
        "product": ['"Kite, 7"" size"', '7" pot', '"Pot"s', "back\\slash", " padded "],
        "category": ['"Bath, Body"', "x" * 65, '""', '""""', "toys "],
        "quantity": ["-1", '"4"', "2147483648", "1.0", "two", "1e2", "007", "3\r"],
        "unit_price": [
            "1e1",
            ".5",
            "5.",
            "NaN",
            "Infinity",
            "1d",
            "$1.00",
            '"1,249.00"',
            "0x10",
            ".",
        ],
        "sale_date": [text for text in _INVALID_DATES + _EDGE_CASE_DATES if text],
    }
    defaults = {
        "id": "1",
        "product": "Kite",
        "category": "Toys",
        "unit_price": "2.50",
        "sale_date": "2024-01-05",
    }
    headers = [
        "id,product,category,quantity,unit_price,sale_date",
        "sale_date,unit_price,quantity,category,id,till_no,channel,discount_pct",
        "ID,\"quantity\",quantity,,unit_price,odd`na.me '${x}',sale_date,id",
        "id,category,quantity,unit_price,sale_date",
        "",
    ]
    files = {}
    for file_index, header in enumerate(headers * 3):
        columns = header.replace('"', "").split(",")
        lines = [header]
        for _ in range(rng.choice([0, 3, 60])):
            line = ",".join(
                _maybe_edge_case(
                    rng, defaults.get(name, "3"), ["", *edge_cases.get(name, [])], 0.15
                )
                for name in columns
            )
            lines.append(
                _maybe_edge_case(
                    rng,
                    line,
                    [
                        "",
                        " ",
                        header,
                        line + ",",
                        line + ',"open',
                        '"' + line,
                        line[:9],
                        '"',
                    ],
                )
            )
        files[f"raw/export_{file_index:02d}.csv"] = lines
    longest_file = max(files.values(), key=len)
    files["raw/reordered.csv"] = [longest_file[0], "", *reversed(longest_file)]
    files["raw/one_more.csv"] = [*longest_file, "1,Kite"]
    files["raw/z_twice.csv"] = [headers[0], "a", "a"]
    files["raw/z_other_twice.csv"] = [headers[0], "b", "b"]
    # Line numbers must be increasing but need not be contiguous.
    return [
        (path, len(path) % 3 + 2 * index, line)
        for path, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_release(rng: random.Random) -> list[str]:
    edge_case_cells = [
        "(NA)",
        "NaN",
        "12,408",
        "4521r",
        "1000",
        "1000.01",
        "1e7",
        "9999999.99",
        "+2e3",
        "-5000",
        "0.98",
        "5 5",
    ]
    lines = ["Monthly sales", "", "YEAR JAN FEB", "2024", "2023 was revised"]
    for year in (
        "1991",
        "1992",
        "2023",
        "2024",
        "2024",
        "2030",
        "2031",
        "02024",
        "２０２４",
    ):
        month_count = _maybe_edge_case(rng, 12, [3, 11, 13])
        month_cells = [
            _maybe_edge_case(rng, rng.choice(["4000", "4000", "4001"]), edge_case_cells)
            for _ in range(month_count)
        ]
        lines.append(
            rng.choice(["", "\t "])
            + rng.choice([" ", "   ", "\t", "\v", "\r"]).join([year, *month_cells])
            + "\r"
        )
    return lines


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    paths = [
        f"raw/retail_sales/ingest_date={day}/{name}"
        for day in (
            "2025-10-16",
            "2025-11-14",
            "2026-01-15",
            "2026-03-14",
            "2026-02-30",
            "2026-1-15",
        )
        for name in (
            "s1.csv",
            "s1.txt",
            "crêpes & 100%.a.csv",
            "_total.txt",
            "s2.CSV",
            "s2.csv.bak",
            "sub/s3.csv",
        )
        if name == "s1.csv" or rng.random() < 0.8
    ]
    return [
        (path, index + 1, line)
        for path in paths
        for index, line in enumerate(_generate_release(rng))
    ]


def _generate_downloads(rng: random.Random) -> list[tuple]:
    rows = []
    bodies = ["\n".join(_generate_release(rng)) for _ in range(2)]
    for category in (
        "s1",
        "s2",
        "crêpes & 100%.a",
        "a+b [1] {2}*",
        "_total",
        ".x",
        "always_down",
    ):
        for day in (14, 14, 15, 17, 16, 17):
            status = (
                503
                if category == "always_down"
                else _maybe_edge_case(rng, 200, [None, 399, 400, 404], 0.4)
            )
            body = _maybe_edge_case(
                rng, rng.choice(bodies), [None, "", "Closed for upkeep\n"], 0.25
            )
            error = rng.choice([None, "", "timed out"])
            rows.append(
                (
                    len(rows) - 5,
                    date(2026, 3, day),
                    category,
                    "https://figures.example/",
                    status,
                    body,
                    error,
                )
            )
    return rows


def _generate_figures(rng: random.Random) -> list[tuple]:
    rows = []
    for category in [
        "all_trade_national",
        None,
        "",
        "unlisted",
        *(f"s{index}" for index in range(14)),
    ]:
        for year in range(2019, 2025):
            if (category, year) == ("s3", 2021):
                continue
            for month in range(1, 13):
                sales = round(
                    4000 + 500 * math.sin(month) + rng.gauss(0, 60) + 40 * (year - 2019)
                ) + 0.5 * (month % 2)
                sales = (
                    4000.0
                    if category == "s4"
                    else _maybe_edge_case(
                        rng, sales, [None, 0.0, -7.0, 10 * sales], 0.03
                    )
                )
                rows.append(
                    (
                        category,
                        sales,
                        _maybe_edge_case(
                            rng, f"{year}-{month:02d}-01", [None, '"\n\\']
                        ),
                        year,
                        month,
                    )
                )
    rows += rows[:30] + [
        (category, 4100.0, day, year, month)
        for category, _, day, year, month in rows[::50]
    ]
    rows += [
        ("s5", sales, None, 2024, month)
        for month, sales in enumerate([NAN, NAN, INF, -INF, 1e20, 0.2], 5)
    ]
    edge_case_years = [None, INT_MIN, INT_MAX, 1991, 2024]
    rows += [
        ("s6", 5000.0, None, year, month)
        for year in edge_case_years
        for month in (None, 0, 13)
    ]
    rows += [
        ("s1", 5000.0, None, 2022, 13),
        ("s1", 5000.0, None, 1992, 1),
        ("lonely", 0.2, None, 2024, 1),
    ]
    return rows


def _build_hierarchy() -> list[tuple]:
    chain = [(f"s{index}", f"s{index + 1}") for index in range(9)]
    cycle = [("s9", "s10"), ("s10", "s11"), ("s11", "s9")]
    return [
        *chain,
        *cycle,
        ("s12", "s12"),
        ("s13", "unlisted"),
        ("", "s12"),
        ("all_trade_national", None),
        ("x", "s5"),
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    invalid_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"[]",
        b"{}",
        b"17",
        b'"text"',
        b"{'year': 2024}",
        b'{"a":1,"a":"1","":null}',
    ]
    edge_case_categories = [None, "", 12, "12", True, ["s1"], 'crêpe "x"\\']
    rows = []
    for partition in (0, 1, -4):
        event_time = datetime(2025, 7, 28, tzinfo=UTC)
        for offset in range(300):
            fields = {
                "year": _maybe_edge_case(
                    rng, 2024, [None, "2024", 2024.0, 2**31, INT_MIN, 25, True]
                ),
                "month": _maybe_edge_case(rng, rng.randint(1, 2), [0, 13, 1.5, [1]]),
                "category": _maybe_edge_case(
                    rng, rng.choice(["s1", "s2"]), edge_case_categories, 0.3
                ),
                "sales": _maybe_edge_case(
                    rng,
                    rng.choice([4000, 4200.0, 4200.5, 4500]),
                    [None, "4000", "NaN", NAN, 0, -5, 1e7],
                ),
                "date": _maybe_edge_case(rng, "2024-01-01", [None, 20240101]),
                _maybe_edge_case(
                    rng, "unit", ["Year", "_seal", "flawed", "a.b"]
                ): rng.choice(["m", {"year": 1}, [{}], False]),
            }
            payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
            malformed = [
                payload[:-1],
                payload + b"x",
                payload + payload,
                payload + b"," + payload,
                b"[" + payload + b"]",
                payload[:-1] + b",}",
            ]
            edge_cases = [
                b"\n " + payload + b"\t",
                payload + b"]}",
                payload.replace(b"s1", b"\xff"),
                payload.replace(b"s1", b"\\q"),
            ]
            event_time += timedelta(
                minutes=rng.choice([0, 1, 30, 200]), microseconds=rng.randrange(2)
            )
            delay = timedelta(hours=_maybe_edge_case(rng, 0, [1, 24, 25, 200]))
            rows.append(
                (
                    partition,
                    offset * 5000 - 9,
                    event_time - delay,
                    _maybe_edge_case(
                        rng, payload, invalid_payloads + malformed + edge_cases, 0.2
                    ),
                )
            )
    return rows
