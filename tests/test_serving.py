"""Serve ratios on hand-computed cases made up for the test, and styles against plain k-means runs."""

from __future__ import annotations

import numpy as np
import pytest

from deuce.plans.serving import COUNTS, RATIOS, serve_ratios, serve_styles

SCHEMA = "season int, tourney_id string, match_num int, winner_id string, loser_id string, "
SCHEMA += ", ".join(f"{role}_{c} int" for role in ("winner", "loser") for c in COUNTS)


def test_ratios_count_each_complete_match_once(spark):
    full, other = (10, 5, 100, 60, 45, 20), (2, 4, 50, 20, 10, 15)
    rows = [
        (2000, "t", 1, "a", "b", *full, *other),
        (2001, "t", 1, "a", "b", *full, *other),
        (2001, "t", 2, "b", "a", *other, *full[:5], None),
        (2001, "t", 3, "c", "d", 0, 0, 0, 0, 0, 0, 1, 0, 30, 30, 20, 0),
    ]
    found = {r[0]: tuple(r)[1:] for r in serve_ratios(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {"a", "b"}
    assert found["a"] == pytest.approx((0.1, 0.05, 0.6, 0.75, 0.5))
    assert found["b"] == pytest.approx((0.04, 0.08, 0.4, 0.5, 0.5))


def spread_within(points, style):
    return sum(((points[style == s] - points[style == s].mean(0)) ** 2).sum() for s in np.unique(style))


def plain_run(points, k, rng):
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(100):
        style = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[style == s].mean(0) if (style == s).any() else centres[s] for s in range(k)])
    return spread_within(points, style)


def test_styles_are_as_tight_as_the_best_of_many_runs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for n in range(400):
        counts = []
        for lean in rng.integers(0, 4, 2):
            first = int(rng.integers(500, 700))
            counts += [int(rng.integers(20, 60)) * (1 + int(lean)), int(rng.integers(10, 60)), 1000, first, int(first * rng.uniform(0.6, 0.8)), 150]
        rows.append((2000, "t", n, f"w{n}", f"l{n}", *counts))
    matches = spark.createDataFrame(rows, SCHEMA)
    players = spark.createDataFrame([(r[k], "x") for r in rows for k in (3, 4)], "player_id string, name string")
    found = serve_styles(matches, players).toPandas()
    assert len(found) == 800 and set(found["style"]) == set(range(5))
    points = found[list(RATIOS)].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    best = min(plain_run(points, 5, rng) for _ in range(20))
    assert spread_within(points, found["style"].to_numpy()) <= 1.05 * best
    assert serve_styles(matches.limit(0), players).count() == 0
