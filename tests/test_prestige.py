"""Player prestige against the exact solution of its equations.  All matches are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from deuce.plans.prestige import player_prestige

MATCHES = "season int, tourney_id string, match_num int, winner_id string, loser_id string, round string"


def exact_scores(results):
    """Scores of (winner, loser) pairs, with the standing of unbeaten players dealt out evenly."""
    names = sorted({p for r in results for p in r})
    n = len(names)
    passed = np.zeros((n, n))
    for winner, loser in results:
        passed[names.index(winner), names.index(loser)] += 1
    lost = passed.sum(0)
    passed = np.where(lost > 0, passed / np.maximum(lost, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n)), strict=True))


def random_results(players, matches):
    rng = np.random.default_rng(4)
    pairs = rng.integers(0, players, (matches, 2)) // rng.integers(1, 4, (matches, 1))
    return [(f"p{min(a, b)}", f"p{max(a, b)}") if rng.random() < 0.8 else (f"p{max(a, b)}", f"p{min(a, b)}") for a, b in pairs if a != b]


@pytest.mark.parametrize(
    "results",
    [
        [("a", "b")],
        [("a", "b"), ("b", "c"), ("c", "d"), ("a", "c")],
        [("a", "b"), ("b", "a"), ("c", "d"), ("d", "c"), ("c", "d")],
        [(p, q) for rival in "abd" for p, q in (("c", rival), (rival, "c"))],
        [(p, q) for p, q in ("ab", "bc", "ca", "de", "ef", "fg", "gd", "ad", "da", "ah", "hb")],
        random_results(60, 500),
    ],
    ids=["one match", "an unbeaten player", "two separate rounds", "standings that swing", "rings of players", "many matches"],
)
def test_scores_solve_the_equations(spark, results):
    rows = [(2001, "t", k, w, loser, "F") for k, (w, loser) in enumerate(results)]
    # The first match again in an earlier season's file, and a player against the same id.
    rows += [(2000, "t", 0, results[0][1], results[0][0], "F"), (2001, "u", 1, "x", "x", "F")]
    players = spark.createDataFrame([(p, p.upper()) for r in results for p in r], "player_id string, name string").distinct()
    found = {r["player_id"]: r for r in player_prestige(spark.createDataFrame(rows, MATCHES), players).collect()}
    wanted = exact_scores(results)
    assert found.keys() == wanted.keys()
    for player, score in wanted.items():
        row = found[player]
        assert row["score"] == pytest.approx(score, rel=1e-3)
        assert (row["name"], row["wins"], row["losses"]) == (
            player.upper(), sum(w == player for w, _ in results), sum(loser == player for _, loser in results)
        )


def test_no_matches_give_no_players(spark):
    players = spark.createDataFrame([("a", "A")], "player_id string, name string")
    assert player_prestige(spark.createDataFrame([], MATCHES), players).count() == 0
