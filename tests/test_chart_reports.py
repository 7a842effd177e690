"""Tests for chart reports against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparison import assert_same_rows, run_jobs_concurrently
from tests.rows import snapshot, write_tables

# Scrape dates. The first three fall in the week of 30 December, the last in the week of 6 January.
D1, D2, D3, D9 = (date(2025, 1, day) for day in (1, 2, 3, 9))

# A appears in every scrape; its gross drops and then recovers. B starts tied with A, has an
# unparseable gross on D2, is valid again on D3 and is missing on D9.
SNAPSHOT_ROWS = [
    *(snapshot("A", "$100"), snapshot("A", "$40"), snapshot("A", "$99.5", 2)),
    *(snapshot("A", "$80", 3), snapshot("A", "$200", 9)),
    *(snapshot("B", "$100"), snapshot("B", "-", 2), snapshot("B", "$110", 3)),
    *[snapshot(None, "$2,147,483,647.5", 3, domestic="$2,147,483,647")] * 2,
]

EXPECTED = {
    "title_gross_history": [
        ("A", D1, D3, 100, 2, False),
        ("A", D3, D9, 80, 1, False),
        ("A", D9, None, 200, 1, True),
        ("B", D1, D3, 100, 1, False),
        ("B", D3, None, 110, 1, True),
    ],
    "chart_day_changes": [
        (D2, "B", D1, "left", 100, None),
        (D3, "A", D2, "changed", 100, 80),
        (D3, "B", D2, "entered", None, 110),
        (D9, "A", D3, "changed", 80, 200),
        (D9, "B", D3, "left", 110, None),
    ],
    "revenue_overflow_audit": [(None, "worldwide", 2, D3, 2**31)],
    "snapshot_missing_days": [(date(2025, 1, 4), date(2025, 1, 8), 5, 4, 1)],
    "gross_restatements": [("A", D3, 80, D2, 100, D9)],
    "daily_takings": [
        ("A", D1, 100, None, None, None),
        ("A", D2, 100, 1, 0, 0),
        ("A", D3, 80, 1, -20, -20),
        ("A", D9, 200, 6, 120, 100),
        ("B", D1, 100, None, None, None),
        ("B", D3, 110, 2, 10, 10),
    ],
    "weekly_top_titles": [
        (date(2024, 12, 30), 1, "B", 110, 110),
        (date(2024, 12, 30), 2, "A", 80, 80),
        (date(2025, 1, 6), 1, "A", 200, 120),
    ],
    "title_run_profiles": [
        ("A", D1, D9, 4, 80, 200, 2.5, 8),
        ("B", D1, D3, 2, 110, 110, 1.0, 0),
    ],
    "daily_chart_ranks": [
        (D1, "A", 100, 1, None, 1),
        (D1, "B", 100, 1, None, 1),
        (D2, "A", 100, 1, 1, 1),
        (D3, "A", 80, 2, 1, 1),
        (D3, "B", 110, 1, None, 1),
        (D9, "A", 200, 1, 2, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("chart"), chart_snapshots=SNAPSHOT_ROWS
    )
    return run_jobs_concurrently(spark, EXPECTED, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), [(2025, *row) for row in EXPECTED[name]])
