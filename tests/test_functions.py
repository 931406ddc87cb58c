"""Cell typing, missing tokens, rounding and length fitting."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from deuce.functions import (
    MISSING_TOKENS,
    birth_year_from_age,
    fit_length,
    null_if_missing,
    parse_compact_date,
    parse_decimal,
    parse_integer,
    round_to_int,
)


def test_missing_tokens_become_null_exactly(spark):
    texts = [*MISSING_TOKENS, "na", " NA", "N/A ", "0", "R"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(null_if_missing(F.col("t"))).collect()]
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == ["na", " NA", "N/A ", "0", "R"]


def test_decimal_parsing_is_strict(spark):
    cases = {
        "12": 12.0, "12.0": 12.0, "90.6": 90.6, "-3.5": -3.5, "+.5": 0.5, "1e3": 1000.0, "1.": 1.0,
        " 5": None, "5 ": None, "inf": None, "Infinity": None, "1d": None, "0x10": None, "1-2": None, "abc": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", parse_decimal(F.col("t"))).collect())
    assert got == cases


def test_integer_and_date_parsing(spark):
    df = spark.createDataFrame([("7", "20090228"), ("7.0", "20090230"), ("x", "2009022"), ("-2", "20091301")], "i string, d string")
    rows = df.select(parse_integer(F.col("i")), parse_compact_date(F.col("d"))).collect()
    assert [r[0] for r in rows] == [7, None, None, -2]
    assert [r[1] for r in rows] == [datetime.date(2009, 2, 28), None, None, None]


def test_round_halves_to_even_and_birth_year(spark):
    df = spark.createDataFrame([(90.6, 2001, 24.9), (2.5, 2002, None), (3.5, 2003, 19.0)], "x double, s int, a double")
    rows = df.select(round_to_int(F.col("x")), birth_year_from_age(F.col("s"), F.col("a"))).collect()
    assert [r[0] for r in rows] == [91, 2, 4]
    assert [r[1] for r in rows] == [1977, None, 1984]


def test_fit_length_cuts_only_trailing_spaces(spark):
    df = spark.createDataFrame([("abcde",), ("abc   ",), ("abcdef",), (None,)], "t string")
    assert [r[0] for r in df.select(fit_length(F.col("t"), 5)).collect()] == ["abcde", "abc  ", "abcdef", None]
