"""Types of servers: players grouped by how often serves go in, win points, and miss.

Only ratios count, so players with few and with many matches compare alike.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.operators.dedup import latest_per_key
from deuce.operators.reshape import unpivot_roles
from deuce.session import stage_table

COUNTS = ["aces", "double_faults", "serve_points", "first_serve_in", "first_serve_won", "second_serve_won"]
RATIOS = {
    "ace_rate": ("aces", "serve_points"),
    "double_fault_rate": ("double_faults", "serve_points"),
    "first_in_rate": ("first_serve_in", "serve_points"),
    "first_won_rate": ("first_serve_won", "first_serve_in"),
    "second_won_rate": ("second_serve_won", "second_serves"),
}


def serve_ratios(matches: DataFrame) -> DataFrame:
    """(player_id, ``RATIOS``) over each player's matches with all serve counts known.

    A match stored under several seasons counts once.  Players who never served,
    or whose first serves were all in or all out, have no such ratios and are left out.
    """
    sides = {role: {"player_id": f"{role}_id", **{c: f"{role}_{c}" for c in COUNTS}} for role in ("winner", "loser")}
    played = latest_per_key(matches, ["tourney_id", "match_num"], ["season"], [c for names in sides.values() for c in names.values()])
    totals = (
        unpivot_roles(played, sides, role_column=None)
        .na.drop("any")
        .groupBy("player_id")
        .agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in COUNTS])
        .withColumn("second_serves", F.col("serve_points") - F.col("first_serve_in"))
        .where("serve_points > 0 and first_serve_in > 0 and second_serves > 0")
    )
    return totals.select("player_id", *[(F.col(part) / F.col(whole)).alias(name) for name, (part, whole) in RATIOS.items()])


def serve_styles(matches: DataFrame, players: DataFrame, styles: int = 5, starts: int = 8) -> DataFrame:
    """Group players into ``styles`` (at least 2) types of servers: player_id, name, the ratios and style.

    Ratios are scaled to equal spread and grouped by k-means, the best of
    ``starts`` runs, since a single one may settle on a poor grouping.  The same
    players always get the same styles; without players the result is empty.
    """
    found = stage_table(serve_ratios(matches).join(players.select("player_id", "name"), "player_id"), "serve-ratios")
    columns = ["player_id", "name", *RATIOS]
    if found.isEmpty():
        return found.select(*columns, F.lit(0).alias("style"))
    ratios = VectorAssembler(inputCols=list(RATIOS), outputCol="ratios").transform(found)
    scaled = StandardScaler(inputCol="ratios", outputCol="scaled", withMean=True).fit(ratios).transform(ratios)
    runs = [KMeans(featuresCol="scaled", predictionCol="style", k=styles, seed=seed, maxIter=50).fit(scaled) for seed in range(starts)]
    return min(runs, key=lambda run: run.summary.trainingCost).transform(scaled).select(*columns, "style")
