"""Tests for draft reports and sheet audits against hand-computed expected rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.comparison import assert_same_rows, run_jobs_concurrently
from tests.rows import snapshot, write_tables

JAN_1, JAN_2, JAN_3 = (date(2025, 1, day) for day in (1, 2, 3))

# Latest revenues: A 30, B 50 (down from 60), C 10, Free 70, Late 70 and M 8 (manual override).
TABLES = {
    "chart_snapshots": [
        *(snapshot("A", "$10"), snapshot("A", "$30", 3), snapshot("A", "$20", 3)),
        *(snapshot("B", "$60"), snapshot("B", "$50", 2), snapshot("C", "$10", 2)),
        *(snapshot("Free", "$70"), snapshot("Late", "$70", 3), snapshot("Out", "$999")),
        *(snapshot("M", "$5"), snapshot("M", "-", 2), snapshot(None)),
        snapshot("A", "$9,999", release_year=2024),
    ],
    "draft_picks": [
        *[("1", "1", "Ann", "A")] * 2,
        ("1", "2", "Bo", "A"),
        ("2", "5", "Cy", "B"),
        ("02", "5", "Cy", "M"),
        ("2", "6", "Di", "Typo"),
        ("2", "x", "Di", "C"),
        ("3", "7", "", "Free"),
        ("3", "8", "Ed", "Out"),
    ],
    "movie_ratings": [("A", "r", "Drama, War"), ("A", "R ", "drama"), ("B", "", " ,")],
    "manual_adds": [
        ("M", "7.5", "1,000", "3000000000", ""),
        ("M", "$9", "", "", "2025-02-30"),
    ],
    "draft_rules": [
        *(("exclusion", "Out", ""), ("exclusion", "M", ""), ("round", "1", "2")),
        *(("movie", "C", "0.5"), ("movie", "B", "2x"), ("Round", "2", "9")),
    ],
}

EXPECTED = {
    "draft_standings": [
        ("Ann", 1, 30, 60.0, "A", 1),
        ("Bo", 1, 30, 60.0, "A", 1),
        ("Cy", 2, 58, 58.0, "B", 3),
        ("Di", 1, 10, 5.0, "C", 4),
    ],
    "draft_standings_by_day": [
        *(
            (JAN_1, "Cy", 2, 68.0, 1),
            (JAN_1, "Ann", 1, 20.0, 2),
            (JAN_1, "Bo", 1, 20.0, 2),
        ),
        *(
            (JAN_2, "Cy", 2, 58.0, 1),
            (JAN_2, "Ann", 1, 20.0, 2),
            (JAN_2, "Bo", 1, 20.0, 2),
        ),
        *(
            (JAN_3, "Cy", 2, 58.0, 3),
            (JAN_3, "Ann", 1, 60.0, 1),
            (JAN_3, "Bo", 1, 60.0, 1),
        ),
        *((JAN_2, "Di", 1, 5.0, 4), (JAN_3, "Di", 1, 5.0, 4)),
    ],
    "draft_round_returns": [
        ("1", 2, 60, 30.0, 120.0, 2),
        ("2", 2, 60, 30.0, 55.0, 0),
        ("02", 1, 8, 8.0, 8.0, 0),
        ("3", 1, 70, 70.0, 70.0, 0),
    ],
    "draft_missed_picks": [
        (1, "Ann", "A", 30, "Free", 70),
        (2, "Bo", "A", 30, "Free", 70),
        (5, "Cy", "B", 50, "Free", 70),
        (5, "Cy", "M", 8, "Free", 70),
        (6, "Di", "Typo", None, "Free", 70),
        (7, "", "Free", 70, "Free", 70),
        (8, "Ed", "Out", None, "Late", 70),
    ],
    "draft_order_audit": [(5, 2, 2)],
    "best_undrafted_titles": [(1, "Late", 70, datetime(2025, 1, 3))],
    "genre_rating_totals": [
        *(("drama", "R", 1, 30), ("war", "R", 1, 30), ("unknown", "UNKNOWN", 5, 208)),
        *(("drama", None, 1, 30), ("war", None, 1, 30), ("unknown", None, 5, 208)),
        *((None, "R", 1, 30), (None, "UNKNOWN", 5, 208), (None, None, 6, 238)),
    ],
    "mart_row_disposition": [
        ("A", "kept", 3, JAN_1, JAN_3),
        ("A", "other_year", 1, JAN_1, JAN_1),
        ("B", "kept", 2, JAN_1, JAN_2),
        ("C", "kept", 1, JAN_2, JAN_2),
        ("Free", "kept", 1, JAN_1, JAN_1),
        ("Late", "kept", 1, JAN_3, JAN_3),
        ("Out", "excluded", 1, JAN_1, JAN_1),
        ("M", "overridden", 2, JAN_1, JAN_2),
        (None, "null_title", 1, JAN_1, JAN_1),
    ],
    "sheet_key_audit": [
        ("draft", "A", 3, 3, False, True),
        ("draft", "Typo", 1, 0, True, False),
        ("ratings", "A", 2, 3, False, True),
        ("manual", "M", 2, 2, False, True),
    ],
    "sheet_cell_audit": [
        ("manual", "M", "revenue", "$9", "unreadable_number", 1),
        ("manual", "M", "domestic_rev", "1,000", "unreadable_number", 1),
        ("manual", "M", "foreign_rev", "3000000000", "too_large", 1),
        ("manual", "M", "release_date", "2025-02-30", "unreadable_date", 1),
        ("draft", "M", "round", "02", "not_a_plain_number", 1),
        ("draft", "C", "overall_pick", "x", "not_a_plain_number", 1),
        ("rules", "B", "multiplier", "2x", "unreadable_number", 1),
        ("rules", "2", "rule_type", "Round", "unknown_rule_type", 1),
    ],
    "manual_override_impact": [("M", 2, 8, 2, JAN_2, 0, True)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs_concurrently(
        spark, EXPECTED, write_tables(tmp_path_factory.mktemp("draft"), **TABLES)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
