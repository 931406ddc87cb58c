"""Ranking players of all eras by whom they beat.

Every lost match passes part of the loser's standing on to the winner, so a win
over a strong player counts for more than one over a weak player.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.plans.records import counted_matches
from deuce.session import stage_table

PASSED_ON = 0.85
HISTORY = 4


def mixing_weights(gram: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Weights, adding up to 1, of the newest and the older points that leave the smallest remainder.

    ``gram`` has the inner products of the older remainders' differences from the
    newest one, ``against`` their inner products with the newest one.
    """
    older = -np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ against
    return np.append(1 - older.sum(), older)


def standings(defeats: DataFrame, players: DataFrame, tolerance: float = 4e-4) -> DataFrame:
    """Return (player_id, score): scores that sum to 1, within twice ``tolerance`` of the exact share.

    ``defeats`` has (loser_id, winner_id, share), the shares of each loser adding
    up to 1; ``players`` has each player_id once.  A player's standing is one unit
    of their own plus ``PASSED_ON`` of what the beaten pass on.  A guess leaves a remainder,
    the difference that passing on once more makes.  Nothing passed on is negative, so
    once no remainder exceeds ``tolerance`` units, no standing is off by more
    than that share of itself.

    Each step mixes the last few guesses so that their remainders cancel out (Anderson
    mixing), which takes about ten steps.  Passing on once shrinks the remainders'
    sum by 15% at least; where a mix does worse, that is done instead, so
    the steps always end.  What players who never lost keep would be dealt out evenly, which scales
    all scores alike and so needs no step of its own.
    """
    state = stage_table(players.select("player_id", F.array(F.lit(0.0)).alias("x"), F.array(F.lit(1.0)).alias("rest")), "standings")
    points, least = 1, float("inf")
    while True:
        size = 1 / F.greatest(F.col("x")[0], F.lit(1.0))
        apart = [(F.col("rest")[k] - F.col("rest")[0]) * size for k in range(1, points)]
        products = [F.sum(a * b) for k, a in enumerate(apart) for b in [*apart[k:], F.col("rest")[0] * size]]
        largest, total, *found = state.agg(F.max(F.abs(F.col("rest")[0])), F.sum(F.abs(F.col("rest")[0])), *products).first()
        if largest is None or largest <= tolerance:
            break
        if total > PASSED_ON * least * (1 + 1e-9) and points > 1:
            # The last mix did worse than a plain step from the guess before it.
            state = state.select("player_id", F.slice("x", 2, HISTORY).alias("x"), F.slice("rest", 2, HISTORY).alias("rest"))
            points, weights = points - 1, np.eye(1, points - 1)[0]
            least = float("inf")
        else:
            gram, against, values = np.zeros((points - 1, points - 1)), np.zeros(points - 1), iter(found)
            for k in range(points - 1):
                for j in range(k, points - 1):
                    gram[k, j] = gram[j, k] = next(values)
                against[k] = next(values)
            weights, least = mixing_weights(gram, against), total
        guess = sum(float(w) * (F.col("x")[k] + F.col("rest")[k]) for k, w in enumerate(weights))
        guessed = state.withColumn("guess", guess)
        passed = (
            defeats.join(guessed.select("player_id", "guess"), F.col("loser_id") == F.col("player_id"))
            .groupBy("winner_id")
            .agg((F.sum(F.col("share") * F.col("guess")) * PASSED_ON).alias("gained"))
        )
        rest = 1 + F.coalesce("gained", F.lit(0.0)) - F.col("guess")
        state = stage_table(
            guessed.join(passed, F.col("player_id") == F.col("winner_id"), "left").select(
                "player_id",
                F.slice(F.concat(F.array("guess"), "x"), 1, HISTORY + 1).alias("x"),
                F.slice(F.concat(F.array(rest), "rest"), 1, HISTORY + 1).alias("rest"),
            ),
            "standings",
        )
        points = min(points + 1, HISTORY + 1)
    whole = state.agg(F.sum(F.col("x")[0])).first()[0]
    return state.select("player_id", (F.col("x")[0] / whole).alias("score"))


def player_prestige(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Per player of the stored matches: name, wins, losses and score.

    A match stored under several seasons counts once, and matches of a player
    against the same id not at all.
    """
    pairs = stage_table(
        counted_matches(matches).where("winner_id <> loser_id").groupBy("loser_id", "winner_id").agg(F.count(F.lit(1)).alias("n")),
        "defeats",
    )
    none = F.lit(0).cast("long")
    sides = pairs.select(F.col("winner_id").alias("player_id"), F.col("n").alias("won"), none.alias("lost")).union(
        pairs.select("loser_id", none, "n")
    )
    records = stage_table(sides.groupBy("player_id").agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses")), "win-loss")
    defeats = pairs.join(records, F.col("loser_id") == F.col("player_id")).select(
        "loser_id", "winner_id", (F.col("n") / F.col("losses")).alias("share")
    )
    return (
        records.join(standings(stage_table(defeats, "shares"), records), "player_id")
        .join(players.select("player_id", "name"), "player_id", "left")
        .select("player_id", "name", "wins", "losses", "score")
    )
