"""Hard negatives are those that scoring every pair finds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deuce.llm import hard_negatives as module
from deuce.llm.hard_negatives import OneBitCodes, hard_negatives

SCHEMA = "vec_id long, label int, scaled array<long>, rank int, code string"


def all_pairs(rows, positives=5, negatives=5):
    """Every hundredth row's hard negatives, from the scores of all pairs of equal length."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2]]
    found = []
    for anchor, label, vector in (r[:3] for r in rows if r[0] % 100 == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other[2], strict=True)), other[0], other[1])
            for other in rows if other[0] != anchor and len(other[2]) == len(vector)
        )
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, own in scored if own != label and -80 * positive <= -100 * s <= -100 * positive]
            found += [(anchor, positive_id, k + 1, i, -positive, s) for k, (i, s) in enumerate(fits[:negatives])]
    return sorted(found)


def check(spark, rows):
    vectors = spark.createDataFrame([(*r[:3], 1, "x") for r in rows], SCHEMA)
    found = hard_negatives(vectors, F.col("vec_id") % 100 == 0, "vec_id", "scaled", "label").collect()
    expected = all_pairs(rows)
    assert sorted(map(tuple, found)) == expected
    return len(expected)


@pytest.mark.parametrize("dimensions", [1, 8, 64, 100])
def test_intervals_hold_every_inner_product(dimensions):
    rng = np.random.default_rng(dimensions)
    middle = rng.normal(size=(1, dimensions)) * 200
    rows = np.rint(np.concatenate([rng.normal(size=(300, dimensions)) * 100, middle + rng.normal(size=(100, dimensions)) * 9, np.zeros((2, dimensions))]))
    code = OneBitCodes(dimensions)
    low, high = code.intervals(rows, *code.encode(rows))
    true = rows @ rows.T
    assert (low <= true).all() and (true <= high).all()
    if dimensions == 64:
        assert (high < 0.9 * np.diag(true)[:, None]).mean() > 0.5, "most pairs must be ruled out"


@pytest.mark.parametrize("at_once", [2, 1000])
def test_made_up_vectors(spark, monkeypatch, at_once):
    """Clusters that hold several labels, copies, and one label with most rows."""
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(6, 16)) * 60
    rows = []
    for i in range(1500):
        vector = middles[i % 6] + rng.normal(size=16) * 12
        rows.append((i, int(rng.choice([0, 1, 2, 3], p=[0.7, 0.1, 0.1, 0.1])), np.floor(vector).astype(int).tolist()))
    rows += [(2000 + i, i % 3, rows[i % 4 * 100][2]) for i in range(300)]
    assert check(spark, rows) > 100


def test_odd_rows(spark):
    rows = [
        (0, 1, [3, 4]), (1, 1, [3, 4]), (2, 1, [3, 4]), (3, 2, [3, 3]), (4, 2, [3, 3]), (5, None, [3, 4]), (None, 2, [3, 4]),
        (6, 2, None), (7, 2, []), (8, 2, [3, 4, 5]), (100, 2, [0, 0]), (9, 1, [0, 0]), (200, 3, [-3, -4]), (10, 3, [1, 1]),
        (300, 4, [3, 4]), (11, 1, [2**40, 1]), (12, 2, [2**40, 0]), (400, 5, [1, 2, 3, 4]), (3, 2, [3, 3]),
    ]
    check(spark, rows)
    check(spark, [])
    check(spark, [(5, 1, [1, 2])])
