"""Match predictions: as good as a plain regression on ranks, and blind to the match itself."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from deuce.plans import jobs
from deuce.plans.winners import match_features, winner_predictions

MATCHES = "season int, tourney_id string, match_num int, winner_id string, loser_id string, round string"
PLAYERS = "player_id string, height double"
RANKINGS = "season int, tourney_id string, player_id string, rank double, points double"


def logistic(x, y, steps=50):
    """Weight and intercept of a one-variable logistic regression, by Newton's method."""
    x, theta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ theta))
        theta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-9 * np.eye(2), x.T @ (y - p))
    return theta


def test_error_is_within_reach_of_the_rank_regression(spark, data_dir):
    tables = jobs.season_tables(spark, os.path.join(data_dir, "sf0.01"))
    parts = tables.fact_rows("matches"), tables.players, tables.fact_rows("rankings")
    rows = match_features(*parts).toPandas()
    train = rows[(rows.season < 2019) & (rows.player_a != rows.player_b)]
    weight, intercept = logistic(train["rank"].to_numpy(), train.a_won.to_numpy(float))
    test = rows[rows.season >= 2019]
    plain = ((1 / (1 + np.exp(-weight * test["rank"] - intercept)) - test.a_won) ** 2).mean()
    found = winner_predictions(*parts).toPandas()
    assert len(found) == len(test) and found.p_a_wins.between(0, 1).all()
    assert ((found.p_a_wins - found.a_won) ** 2).mean() <= plain + 0.005


def test_result_of_a_judged_match_changes_no_prediction(spark):
    """Made-up matches; the last season is predicted with its results turned around too."""
    rng = np.random.default_rng(1)
    rows = []
    for season in range(2010, 2021):
        for k in range(40):
            a, b = rng.choice(8, 2, replace=False)
            first, second = (a, b) if rng.random() < 1 / (1 + np.exp(a - b)) else (b, a)
            rows.append((season, f"{season}-T", k, f"p{first}", f"p{second}", "F"))
    players = spark.createDataFrame([(f"p{i}", None if i == 3 else 180.0 + i) for i in range(8)], PLAYERS)
    ranks = spark.createDataFrame([(s, f"{s}-T", f"p{i}", float(i) if i else None, None) for s in range(2010, 2021) for i in range(7)], RANKINGS)
    turned = [(s, t, k, *((b, a) if s == 2020 else (a, b)), r) for s, t, k, a, b, r in rows]
    found = [
        {r["match_num"]: (r["player_a"], r["p_a_wins"]) for r in winner_predictions(spark.createDataFrame(m, MATCHES), players, ranks, 2020).collect()}
        for m in (rows, turned)
    ]
    assert found[0] == found[1] and len(found[0]) == 40
    matches = spark.createDataFrame(rows, MATCHES)
    untrained = winner_predictions(matches.where(F.col("season") == 2020), players, ranks, 2020)
    assert {r["p_a_wins"] for r in untrained.collect()} == {0.5}
