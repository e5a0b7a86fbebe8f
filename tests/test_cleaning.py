"""Cell cleaners on hand-built text, including malformed and hostile input."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.functions.cleaning import (
    clean_float, clean_int, game_date, height_display, split_pair, unicode_trim, url_param,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_int(spark):
    vals = ["1,234", "12.9", "-3.7", "1e3", "-", "", "DNP", "5f", "45%", "inf", "nan", " 7 ", " 12 ",
            "99999999999", None, ".5"]
    assert one_col(spark, vals, clean_int) == [1234, 12, -3, 1000, None, None, None, None, None, None, None, 7, 12,
                                               None, None, 0]


def test_clean_float(spark):
    vals = ["45.5%", ".750", "1,234.5", "", "-", "nan", "inf", "1e2", " 3 ", None]
    assert one_col(spark, vals, clean_float) == [45.5, 0.75, None, None, None, None, None, 100.0, 3.0, None]


def test_split_pair(spark):
    df = spark.createDataFrame([("95-269",), ("3 - 4",), ("78-70 OT",), ("-",), ("99999999999-1",), (None,)], "v string")
    a, b = split_pair("v")
    got = [tuple(r) for r in df.select(a, b).collect()]
    assert got == [(95, 269), (3, 4), (None, None), (None, None), (None, None), (None, None)]


def test_height_round_trip(spark):
    df = spark.createDataFrame([("6-1",), ("6-13",), ("6'1",), ("0-0",)], "v string")
    ft, inch = split_pair("v")
    inches = (ft * 12 + inch).alias("i")
    got = [tuple(r) for r in df.select(inches, height_display(inches)).collect()]
    assert got == [(73, "6-1"), (85, "7-1"), (None, "—"), (0, "—")]


def test_game_date(spark):
    vals = ["Fri Nov 7, 2025", "Nov 7, 2025", "TBA", "11/07/2025", None, "Mon Feb 30, 2025", "Sat Dec 13, 2025"]
    assert one_col(spark, vals, game_date) == [datetime.date(2025, 11, 7), None, None, None, None, None,
                                               datetime.date(2025, 12, 13)]


def test_url_param(spark):
    df = spark.createDataFrame([("t.php?Team=North+Tech",), ("t.php?Team=North Tech",), ("t.php?Team=&Team=B",),
                                ("p.php?person=x%20y",), ("p.php?Person=%E9t%",), ("p.php#Team=A",),
                                ("t.php?Team=A#frag",)], "v string")
    got = [tuple(r) for r in df.select(url_param("v", "Team"), url_param("v", "Person", fallback="person")).collect()]
    assert got == [("North Tech", None), ("North Tech", None), ("B", None), (None, "x y"), (None, "%E9t%"),
                   (None, None), ("A", None)]


def test_unicode_trim(spark):
    assert one_col(spark, ["  a b \t\n", "x"], unicode_trim) == ["a b", "x"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_cleaners_never_raise(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    a, b = split_pair("v")
    df.select(clean_int("v"), clean_float("v"), a, b, game_date("v"), url_param("v", "Team")).collect()


def test_infinite_numbers_broken_escapes_and_no_break_spaces(spark):
    from courtline.functions.cleaning import clean_float, split_pair, url_param
    row = spark.range(1).select(clean_float(F.lit("1e400")), url_param(F.lit("/p?Team=caf%E9"), "Team"), url_param(F.lit("/p?Team=caf%C3%A9"), "Team"),
                                split_pair(F.lit("6\u00a0- 1"))[0]).first()
    assert tuple(row) == (None, "caf%E9", "caf\u00e9", 6)
