"""Column expressions on small invented rows, including the odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linework.functions.dates import day_label, iso_date_text, iso_weekday, lenient_date, strict_date
from linework.functions.text import (clean_line, parse_decimal, parse_long, split_fields, split_tags,
                                     trim_control)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_split_fields_drops_only_trailing_empties(spark):
    got = _one(spark, lambda c: split_fields(c, "|"), ["|Drama||Comedy|", "||", "", "a", None, "a||"])
    assert got == [["", "Drama", "", "Comedy"], [], [""], ["a"], None, ["a"]]


def test_split_fields_multichar_separator_is_left_to_right(spark):
    got = _one(spark, lambda c: split_fields(c, "::"), ["1::T: x::G", "a:::b", "a:::", "::::"])
    assert got == [["1", "T: x", "G"], ["a", ":b"], ["a", ":"], []]


def test_split_on_regex_characters_is_literal(spark):
    assert _one(spark, lambda c: split_fields(c, "."), ["a.b"]) == [["a", "b"]]
    assert _one(spark, lambda c: split_tags(c, "|"), ["a||b|", "|"]) == [["a", "b"], []]


def test_clean_line_removes_one_cr_and_first_line_mark(spark):
    df = spark.createDataFrame([("﻿a\r", True), ("﻿b\r\r", False)], "line string, first boolean")
    got = [r[0] for r in df.select(clean_line("line", F.col("first"))).collect()]
    assert got == ["a", "﻿b\r"]


def test_integer_and_decimal_parsing(spark):
    assert _one(spark, parse_long, ["7", "+7", "-7", " 7", "7.0", "", "99999999999999999999", "1,5"]) == \
        [7, 7, -7, None, None, None, None, None]
    got = _one(spark, parse_decimal, ["4", "4.25", "-1e2", ".5", "NaN", "four", "", "1e", "Infinity"])
    assert got[:4] == [4.0, 4.25, -100.0, 0.5] and got[4] != got[4] and got[5:] == [None] * 4


def test_trim_control_strips_tabs_and_spaces(spark):
    assert _one(spark, trim_control, [" \tMusic \t", "\x01x\x1f", ""]) == ["Music", "x", ""]


def test_lenient_dates(spark):
    days = ["2/30/2025", "01/05/2026 06:00", "  1/1/2025", "0/15/2025", "13/1/2025", "1/0/2025",
            "2026-01-05", "1/5/26", "1/5/20256", "n/a", "", None, "12/31/2025x"]
    got = _one(spark, lenient_date, days)
    assert got == [dt.date(2025, 3, 2), dt.date(2026, 1, 5), dt.date(2025, 1, 1), dt.date(2024, 12, 15),
                   dt.date(2026, 1, 1), dt.date(2024, 12, 31), None, None, None, None, None, None,
                   dt.date(2025, 12, 31)]


def test_weekday_numbers_and_labels(spark):
    # 2025-01-06 is a Monday; Thursday is spelled THR.
    days = ["1/6/2025", "1/9/2025", "1/12/2025", "junk", None]
    assert _one(spark, lambda c: iso_weekday(lenient_date(c)), days) == [1, 4, 7, None, None]
    assert _one(spark, day_label, days) == ["MON", "THR", "SUN", "0", "0"]
    assert _one(spark, lambda c: day_label(c, raw_fallback=True), days) == ["MON", "THR", "SUN", "junk", None]


def test_strict_dates_and_iso_text(spark):
    days = ["2/28/2025", "2/30/2025", "1/5/2026 06:00", "junk"]
    assert _one(spark, strict_date, days) == [dt.date(2025, 2, 28), None, None, None]
    assert _one(spark, lambda c: iso_date_text(lenient_date(c)), days) == ["2025-02-28", "2025-03-02", "2026-01-05", None]


def test_numbers_and_dates_at_their_limits(spark):
    df = spark.createDataFrame([("3\r", "999999999/1/2025"), ("3\n", "1/99999999999999999999/2025"), ("+3", "13/1/9999"),
                                ("3", "13/0/2024"), ("NaN\n", "0/1/0001")], "n string, d string")
    got = df.select(parse_long("n").alias("n"), parse_decimal("n").alias("x"), lenient_date("d").cast("string").alias("d")).collect()
    assert [(r.n, r.x, r.d) for r in got] == [(None, None, None), (None, None, None), (3, 3.0, None), (3, 3.0, "2024-12-31"),
                                              (None, None, None)]
