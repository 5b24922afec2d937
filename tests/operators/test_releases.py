"""Tests for parsing the lines of release files into monthly figures."""

from datetime import date

import pytest

from tests.support.compare import collect_sorted
from tests.support.tables import make_df, make_year_line
from tillbook.operators import releases
from tillbook.operators.releases import DEFAULT_CURATION_RULES, CurationRules
from tillbook.schemas import TEXT_LINES


def make_lines_df(files: dict[str, list[str]]):
    rows = [
        (f"raw/ingest_date={name}", line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(TEXT_LINES, rows)


def curated(
    files: dict[str, list[str]], rules: CurationRules = DEFAULT_CURATION_RULES
) -> dict[tuple, float]:
    cells_df = releases.select_latest_cells(
        releases.parse_valid_values(make_lines_df(files), rules)
    )
    return {
        tuple(key): sales
        for *key, sales in collect_sorted(
            cells_df, "category", "year", "month", "sales"
        )
    }


def test_month_columns_stay_aligned_regardless_of_whitespace():
    separators = {2020: " ", 2021: "   ", 2022: "\t", 2023: " \t "}
    lines = [
        f"  {make_year_line(year, *range(2001, 2013), gap=separator)} 99999\r"
        for year, separator in separators.items()
    ]
    actual = curated(
        {"2026-01-15/toys.csv": ["Toy sales", "2024 figures follow soon", *lines]}
    )
    assert actual == {
        ("toys", year, month): 2000 + month
        for year in separators
        for month in range(1, 13)
    }


def test_partial_year_is_kept_only_when_min_months_allows():
    files = {"2026-01-15/toys.csv": ["2025 2001 2002"]}
    assert curated(files) == {}
    assert curated(files, CurationRules(min_months=2)) == {
        ("toys", 2025, 1): 2001,
        ("toys", 2025, 2): 2002,
    }


def test_invalid_cell_drops_only_its_month():
    line = make_year_line(
        2024,
        "1000",
        "1000.01",
        "9999999.99",
        "1e7",
        "NaN",
        "12,408",
        "4521r",
        rest="(NA)",
    )
    assert curated({"2026-01-15/toys.csv": [line]}) == {
        ("toys", 2024, 2): 1000.01,
        ("toys", 2024, 3): 9999999.99,
    }


def test_year_bounds_are_inclusive_and_bounds_are_configurable():
    files = {
        "2026-01-15/toys.csv": [
            make_year_line(year, 2000, rest=5) for year in (1991, 1992, 2030, 2031)
        ]
    }
    assert list(curated(files)) == [("toys", 1992, 1), ("toys", 2030, 1)]
    rules = CurationRules(
        first_year=1991, last_year=1991, sales_floor=0, sales_ceiling=10
    )
    assert list(curated(files, rules)) == [
        ("toys", 1991, month) for month in range(2, 13)
    ]


def test_category_defaults_to_file_stem_unless_overridden():
    files = {
        "2026-01-15/a.b.csv": [make_year_line(2024, 3000, rest=0)],
        "2026-01-15/c.txt": [make_year_line(2024, 4000, rest=0)],
    }
    assert curated(files) == {("a.b", 2024, 1): 3000, ("c", 2024, 1): 4000}
    assert curated(files, CurationRules(category="all")) == {("all", 2024, 1): 4000}


def test_deduplicates_months_by_latest_release_then_greatest_path_then_greatest_line():
    files = {
        "2026-02-01/toys.csv": [make_year_line(2024, 2001, rest=0)],
        "2026-01-15/toys.txt": [make_year_line(2024, 9000, 2002, rest=0)],
        "2026-01-15/toys.csv": [
            make_year_line(2024, 9001, 9000, 2003, rest=0),
            make_year_line(2024, 9000, 9000, 9000, 2004, rest=0),
        ],
        "2026-02-30/toys.csv": [make_year_line(2024)],
    }
    assert curated(files) == {
        ("toys", 2024, month): 2000 + month for month in (1, 2, 3, 4)
    }


def test_unpivot_requires_all_month_columns():
    with pytest.raises(ValueError, match="lacks m12"):
        releases.unpivot_months(
            releases.parse_wide_table(make_lines_df({})).drop("m12"), "cell"
        )


def test_revision_history_versions_reverted_values_and_ignores_missing_values():
    sales_by_day = {1: 2000, 2: "(NA)", 3: 2000, 4: 3000, 5: 2000}
    files = {
        f"2026-01-0{day}/toys.csv": [make_year_line(2024, value, rest=0)]
        for day, value in sales_by_day.items()
    }
    assert collect_sorted(
        releases.revision_history(make_lines_df(files)),
        "version",
        "sales",
        "valid_from",
        "valid_to",
    ) == [
        (1, 2000, date(2026, 1, 1), date(2026, 1, 4)),
        (2, 3000, date(2026, 1, 4), date(2026, 1, 5)),
        (3, 2000, date(2026, 1, 5), None),
    ]
