"""Tests for parsing and formatting numbers and dates. Malformed inputs are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from boxtally.functions.casts import parse_date, parse_money, parse_float, parse_integer
from boxtally.functions.seasons import season_label
from boxtally.session import session_settings
from boxtally.sources.literals import create_local_df
from boxtally.sources.publication import render_text
from tests.comparison import assert_same_rows, collect_rows

TEXT_COLUMN = "text"


def evaluate_cast(spark, texts, cast_expr) -> dict:
    df = create_local_df(
        spark, ([text] for text in texts), f"{TEXT_COLUMN} string"
    ).repartition(1)
    return dict(collect_rows(df.select(TEXT_COLUMN, cast_expr.alias("reading"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_integer_rounds_half_away_from_zero(spark, ansi):
    expected = {
        **{
            "1234": 1234,
            " 12 ": 12,
            "\t12\n": 12,
            "+8": 8,
            "-5": -5,
            "007": 7,
            "5.": 5,
        },
        **{
            "12.50": 13,
            "2.5": 3,
            "-0.5": -1,
            ".75": 1,
            "2.4" + "9" * 50: 2,
            "1e3": 1000,
        },
        **{
            "1e-999999999": 0,
            "0e999999999": 0,
            "2147483647": 2**31 - 1,
            "-2147483648": -(2**31),
        },
        **dict.fromkeys(["2147483647.5", "2147483648", "9" * 23, "1e999999999", "1e"]),
        **dict.fromkeys(
            [None, "", ".", "abc", "1 2", "--1", "1,234", "$5", "1f", "0x1F", "1_000"]
        ),
        **dict.fromkeys(["５", "\x015", "5\x7f", "inf", "nan"]),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_cast(spark, expected, parse_integer(col(TEXT_COLUMN), "int"))
            == expected
        )


@settings(max_examples=10, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.text("0123456789" * 3 + "+-.e ", max_size=21), min_size=100, max_size=100
    )
)
def test_parse_integer_matches_decimal_arithmetic(spark, texts):
    def parse_with_decimal(text: str) -> int | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        if not 1e-3 < abs(float(text)) < 1e25:
            return 0 if abs(float(text)) < 1 else None
        number = int(Decimal(text).quantize(1, ROUND_HALF_UP))
        return number if -(2**63) <= number < 2**63 else None

    assert evaluate_cast(spark, texts, parse_integer(col(TEXT_COLUMN))) == {
        t: parse_with_decimal(t) for t in texts
    }


def test_parse_money_always_strips_first_character(spark):
    expected = {
        **{
            "$1,234": 1234,
            "$12.50": 13,
            "$ 7 ": 7,
            "$1e3": 1000,
            "$-5": -5,
            "1234": 234,
        },
        **{
            "€9": 9,
            "😀9": 9,
            "$2,923,706,026": 2_923_706_026,
            f"${2**63 - 1:,}": 2**63 - 1,
        },
        **dict.fromkeys([None, "", "-", "$", "US$5", " $5", "$1.2M", f"${2**63:,}"]),
    }
    assert evaluate_cast(spark, expected, parse_money(TEXT_COLUMN)) == expected


def test_parse_float_rejects_java_suffixes(spark):
    expected = {
        **{"1.5": 1.5, " 2 ": 2.0, "+.25": 0.25, "1e2": 100.0, "0": 0.0},
        **{"inf": float("inf"), "-Infinity": float("-inf"), "nan": float("nan")},
        **dict.fromkeys(["", "2x", "1f", "2d", "1,5", "150%", "0x1p3"]),
    }
    assert_same_rows(
        evaluate_cast(spark, expected, parse_float(col(TEXT_COLUMN))).items(),
        expected.items(),
    )


def test_parse_date_requires_year_month_and_day(spark):
    valid = [
        "2025-1-5",
        " 2025-01-05 ",
        "2025/01/05",
        "2025-01-05 10:00",
        "2025-01-05T10:00:00",
    ]
    incomplete = ["", "2025", "2025-01", "25-01-05", "20250105"]
    invalid = [
        "01/05/2025",
        "2025/01-05",
        "2025-02-30",
        "2025-13-01",
        "2025-01-05x",
        "2025-01-05 a",
    ]
    expected = dict.fromkeys(valid, date(2025, 1, 5)) | dict.fromkeys(
        incomplete + invalid
    )
    assert evaluate_cast(spark, expected, parse_date(col(TEXT_COLUMN))) == expected


def test_season_label_handles_century_rollover(spark):
    expected = {"1946": "1946-47", "1999": "1999-00", "2009": "2009-10"}
    assert (
        evaluate_cast(spark, expected, season_label(col(TEXT_COLUMN).cast("int")))
        == expected
    )


def test_render_text_converts_missing_value_markers_to_null(spark):
    rows = [
        ("nan", -5, float("nan"), datetime(2025, 1, 2)),
        ("None", None, float("inf"), None),
        ("NaN", 0, 0.0, None),
        ("", 2**31 - 1, 1.1, None),
    ]
    df = create_local_df(
        spark, rows, "title string, amount int, factor float, day timestamp_ntz"
    )
    assert collect_rows(render_text(df)) == [
        (None, "-5", None, "2025-01-02"),
        (None, None, "inf", None),
        ("NaN", "0", "0.0", None),
        ("", "2147483647", "1.1", None),
    ]


def test_multipliers_render_as_shortest_decimal(spark):
    decimal_values = np.arange(1, 20_000) / 1000
    random_values = 10 ** np.random.default_rng(0).uniform(-3, 5, 20_000)
    values = np.concatenate(
        [decimal_values, random_values, 2.0 ** np.arange(-9, 17)]
    ).astype(np.float32)
    df = create_local_df(
        spark, ([float(value)] for value in values), "multiplier float"
    )
    assert collect_rows(render_text(df)) == [(str(value),) for value in values]
