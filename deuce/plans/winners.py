"""Who wins a match, judged from what is known before it.

A logistic regression on the differences between both players: their ranking and
points at the tournament, their height, and how often they won in earlier
seasons.  It is fitted to the matches of earlier seasons and judges later ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.operators.dedup import latest_per_key
from deuce.plans.records import counted_matches
from deuce.session import stage_table

FEATURES = ("rank", "ranked", "points", "height", "record")
# Tasks add up the model's gradients in any order, so decimals far behind these differ between runs.
CHANCE_DECIMALS = 11


def earlier_records(matches: DataFrame) -> DataFrame:
    """(player_id, season, record): log-odds of a win over all seasons before, for each season a player appears in.

    One win and one loss are added, so a newcomer stands at 0.
    """
    sides = [matches.select(F.col(f"{side}_id").alias("player_id"), "season", F.lit(won).alias("won")) for side, won in (("winner", 1), ("loser", 0))]
    seasons = sides[0].union(sides[1]).groupBy("player_id", "season").agg(F.sum("won").alias("won"), F.sum(1 - F.col("won")).alias("lost"))
    before = Window.partitionBy("player_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    won, lost = (F.coalesce(F.sum(c).over(before), F.lit(0)) + 1 for c in ("won", "lost"))
    return seasons.select("player_id", "season", F.log(won / lost).alias("record"))


def _ahead(a: Column, b: Column) -> Column:
    """Log-ratio of two positive numbers; 0 where one is missing or not positive."""
    return F.when((a > 0) & (b > 0), F.log(a / b)).otherwise(0.0)


def match_features(matches: DataFrame, players: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each match once: season, tourney_id, match_num, player_a, player_b, a_won and ``FEATURES``, a's lead over b.

    ``player_a`` is the smaller id as text.  Nothing here depends on the match itself but ``a_won``.
    """
    counted = counted_matches(matches)
    rows = counted.select(
        "season", "tourney_id", "match_num",
        F.least("winner_id", "loser_id").alias("player_a"), F.greatest("winner_id", "loser_id").alias("player_b"),
        (F.col("winner_id") <= F.col("loser_id")).alias("a_won"),
    )
    known = latest_per_key(rankings, ["season", "tourney_id", "player_id"], ["season"], ["rank", "points"])
    records = earlier_records(counted)
    for side in ("a", "b"):
        named = {"player_id": f"player_{side}", "rank": f"rank_{side}", "points": f"points_{side}", "height": f"height_{side}", "record": f"record_{side}"}
        rows = (
            rows.join(known.withColumnsRenamed(named), ["season", "tourney_id", f"player_{side}"], "left")
            .join(players.select("player_id", "height").withColumnsRenamed(named), f"player_{side}", "left")
            .join(records.withColumnsRenamed(named), ["season", f"player_{side}"], "left")
        )
    ranked = [(F.coalesce(F.col(f"rank_{s}"), F.lit(0.0)) > 0).cast("double") for s in ("a", "b")]
    leads = {
        "rank": _ahead(F.col("rank_b"), F.col("rank_a")),
        "ranked": ranked[0] - ranked[1],
        "points": _ahead(F.col("points_a"), F.col("points_b")),
        "height": F.coalesce((F.col("height_a") - F.col("height_b")) / 10, F.lit(0.0)),
        "record": F.coalesce(F.col("record_a") - F.col("record_b"), F.lit(0.0)),
    }
    return rows.select("season", "tourney_id", "match_num", "player_a", "player_b", "a_won", *[c.cast("double").alias(n) for n, c in leads.items()])


def winner_predictions(matches: DataFrame, players: DataFrame, rankings: DataFrame, first_test_season: int = 2019) -> DataFrame:
    """Return every match from ``first_test_season`` on with ``p_a_wins``, the chance given to player_a.

    Earlier seasons train the model; without matches there, or with only one outcome among
    them, the chance is that outcome's share, one half being added to either side.
    """
    rows = stage_table(match_features(matches, players, rankings), "match-features")
    train = rows.where((F.col("season") < first_test_season) & (F.col("player_a") != F.col("player_b")))
    judged = rows.where(F.col("season") >= first_test_season)
    columns = ["season", "tourney_id", "match_num", "player_a", "player_b", "a_won"]
    count, won = train.agg(F.count(F.lit(1)), F.coalesce(F.count_if("a_won"), F.lit(0))).first()
    if won in (0, count):
        return judged.select(*columns, F.lit((won + 0.5) / (count + 1)).alias("p_a_wins"))
    leads = VectorAssembler(inputCols=list(FEATURES), outputCol="leads")
    model = LogisticRegression(featuresCol="leads", labelCol="label", regParam=1e-4, maxIter=50).fit(
        leads.transform(train).select("leads", F.col("a_won").cast("double").alias("label"))
    )
    chance = F.round(vector_to_array("probability")[1], CHANCE_DECIMALS)
    return model.transform(leads.transform(judged)).select(*columns, chance.alias("p_a_wins"))
