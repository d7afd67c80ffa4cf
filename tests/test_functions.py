"""Column functions and response parsing on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest

from growthlens.functions import day_first_date, lenient_date, missing_to_null, round_half_away_int


def test_lenient_date(spark):
    cases = [("2023-01-05", dt.date(2023, 1, 5)), ("2023-01-05 10:00:00", dt.date(2023, 1, 5)),
             ("03/04/2023", dt.date(2023, 3, 4)), ("13/04/2023", dt.date(2023, 4, 13)),
             ("2023/4/5", dt.date(2023, 4, 5)), (None, None), ("", None), ("NaN", None), ("junk", None),
             ("2023-02-30", None), ("13/45/2023", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_day_first_date(spark):
    df = spark.createDataFrame([("03-04-2024",), ("3/4/2024",), ("03.04.2024",)], "s string")
    assert {r[0] for r in df.select(day_first_date("s")).collect()} == {dt.date(2024, 4, 3)}
    bad = spark.createDataFrame([("31-02-2024",)], "s string")
    with pytest.raises(Exception):
        bad.select(day_first_date("s")).collect()


def test_rounding_and_missing(spark):
    df = spark.createDataFrame([(6.99,), (2.5,), (-2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(round_half_away_int("v")).collect()] == [7, 3, -3, None]
    txt = spark.createDataFrame([("",), ("NaN",), ("NA",), ("iOS",)], "t string")
    assert [r[0] for r in txt.select(missing_to_null("t")).collect()] == [None, None, "NA", "iOS"]


def test_profile_counts_nan_and_empty_as_values(spark):
    from growthlens.operators.profiling import profile
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "x")], "a double, b string")
    got = {r[0]: tuple(r[1:]) for r in profile(df).collect()}
    assert got == {"a": ("double", 2, 3), "b": ("string", 2, 3)}


def test_describe_interpolates_like_the_report(spark):
    from growthlens.operators.profiling import describe
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v int")
    row = describe(df, ["v"]).collect()[0]
    assert row["p50"] == 2.5 and row["count"] == 4 and row["min"] == 1 and row["max"] == 10
