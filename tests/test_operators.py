"""Generic operators on small hand-made tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deuce.operators import (
    assign_consecutive_ids,
    attribute_runs,
    auto_bins,
    histogram,
    latest_per_key,
    long_values,
    mode_per_group,
    unpivot_roles,
)


def test_mode_takes_lowest_on_tie(spark):
    df = spark.createDataFrame([(1, 1980), (1, 1979), (1, 1980), (1, 1979), (2, None)], "g int, y int")
    got = dict(mode_per_group(df, ["g"], "y").collect())
    assert got == {1: 1979, 2: None}


def test_latest_per_key_takes_highest_order(spark):
    df = spark.createDataFrame([("p", 2001, 180.0), ("p", 2002, None), ("q", 2001, 170.0)], "k string, s int, h double")
    got = {r["k"]: r["h"] for r in latest_per_key(df, ["k"], ["s"], ["h"]).collect()}
    assert got == {"p": None, "q": 170.0}


def test_unpivot_roles_keeps_repeats(spark):
    df = spark.createDataFrame([(1, "a", "b"), (1, "a", "b")], "m int, w string, l string")
    out = unpivot_roles(df, {"winner": {"id": "w"}, "loser": {"id": "l"}}, keep=["m"]).collect()
    assert sorted((r["m"], r["role"], r["id"]) for r in out) == [(1, "loser", "b")] * 2 + [(1, "winner", "a")] * 2


def test_consecutive_ids_follow_key_order(spark):
    keys = [(s, t, m) for s in (2002, 2001) for t in ("b", "a", "ä") for m in (3, 1, 2)]
    df = spark.createDataFrame(keys, "s int, t string, m int").repartition(5)
    got = sorted((r["id"], r["s"], r["t"], r["m"]) for r in assign_consecutive_ids(df, ["s", "t", "m"], "id", 10).collect())
    assert [g[0] for g in got] == list(range(11, 11 + len(keys)))
    assert [g[1:] for g in got] == sorted(keys)


def test_attribute_runs_counts_a_change_back_as_a_new_version(spark):
    rows = [("p", 2001, 180.0), ("p", 2002, 181.0), ("p", 2003, 180.0), ("p", 2004, 180.0), ("q", 2001, None), ("q", 2002, None)]
    df = spark.createDataFrame(rows, "k string, season int, h double")
    got = sorted(tuple(r) for r in attribute_runs(df, ["k"], "season", ["h"]).collect())
    assert got == [("p", 1, 2001, 2001, 180.0), ("p", 2, 2002, 2002, 181.0), ("p", 3, 2003, 2004, 180.0), ("q", 1, 2001, 2002, None)]


def test_histogram_matches_numpy_auto_rule(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 60, 500).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    long = long_values(df, ["x"])
    bins = {r["variable"]: r for r in auto_bins(long).collect()}["x"]
    n, lo, hi = len(values), values.min(), values.max()
    q75, q25 = np.percentile(values, [75, 25])
    h = min((hi - lo) / (math.log2(n) + 1), max(2 * (q75 - q25) * n ** (-1 / 3), (hi - lo) / (2 * math.sqrt(n))))
    k = math.ceil((hi - lo) / h)
    assert bins["bins"] == k
    counts = [r["count"] for r in sorted(histogram(long).collect(), key=lambda r: r["bin"])]
    want, _ = np.histogram(values, bins=k, range=(lo, hi))
    assert counts == list(want)
    assert sum(counts) == n
