"""Column parsers on small hand-written values, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.functions import text, timestamps
from shelfwise.functions.money import parse_money
from shelfwise.functions.timestamps import parse_timestamps


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(expr(df["raw"])).collect()]


def test_day_first_profile(spark):
    values = [
        "2024-03-05 10:11:12",
        "2024-03-05T10:11:12Z",
        "2024-03-05T12:11:12+02:00",
        "05-03-2024",
        "05/03/2024",
        "03/25/2024",
        "1709633472",
        "45356",
        "  2024-03-05  ",
        "not a date",
        "",
        None,
    ]
    got = _one_column(spark, values, lambda c: parse_timestamps(c, "day_first"))
    assert got[0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[1] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[2] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[3] == dt.datetime(2024, 3, 5)
    assert got[4] == dt.datetime(2024, 3, 5)
    assert got[5] == dt.datetime(2024, 3, 25)
    assert got[6] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[7] == dt.datetime(2024, 3, 5)
    assert got[8] == dt.datetime(2024, 3, 5)
    assert got[9:] == [None, None, None]


def test_month_first_profile(spark):
    values = ["05/03/2024", "25/03/2024", "03/05/2024 02:30:00 PM", "1709633472", "junk", None]
    got = _one_column(spark, values, lambda c: parse_timestamps(c, "month_first"))
    assert got[0] == dt.datetime(2024, 5, 3)
    assert got[1] == dt.datetime(2024, 3, 25)
    assert got[2] == dt.datetime(2024, 3, 5, 14, 30)
    assert got[3] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got[4:] == [None, None]


def test_money_comma_decimal(spark):
    values = ["$12.50", "12,50 EUR", "-3", "1.234,56", "abc", None]
    got = _one_column(spark, values, lambda c: parse_money(c, "comma_decimal"))
    assert got[0] == Decimal("12.50")
    assert got[1] == Decimal("12.50")
    assert got[2] == Decimal("-3")
    # two marks after every comma becomes a dot: not a plain number
    assert got[3] is None
    assert got[4:] == [None, None]


def test_money_separator_aware(spark):
    values = ["1.234,56", "1,234.56", "12,5", "1,234", "1.234.567", "7.25", None]
    got = _one_column(spark, values, lambda c: parse_money(c, "separator_aware"))
    assert got[0] == Decimal("1234.56")
    assert got[1] == Decimal("1234.56")
    assert got[2] == Decimal("12.5")
    assert got[3] == Decimal("1234")
    assert got[4] == Decimal("1234567")
    assert got[5] == Decimal("7.25")
    assert got[6] is None


def test_white_space_is_stripped_from_either_end(spark):
    inner = ["a", "a b", "é", "\x7f", "aé", ""]
    texts = [f"{left}{x}{right}" for x in inner for ws in text.WHITESPACE for left, right in (("", ""), (ws, ""), ("", ws), (ws, ws))]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text.trim_ws("t").alias("trimmed"))
    assert [r.trimmed for r in df.collect()] == [t.strip(text.WHITESPACE) for t in texts]


def test_usual_instants_need_no_trimming(spark):
    rows = spark.createDataFrame([("2025-03-04 05:06:07",), (" 2025-03-04 05:06:07\t",), ("2025-02-30 05:06:07",), ("0000-03-04 05:06:07",)], "t string")
    for profile in (timestamps.parse_day_first, timestamps.parse_month_first, timestamps.parse_zoneless):
        found = [r[0] for r in rows.select(profile("t").cast("string")).collect()]
        assert found == ["2025-03-04 05:06:07", "2025-03-04 05:06:07", None, None]
