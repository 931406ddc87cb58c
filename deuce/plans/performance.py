"""How players do over time and under pressure: winning streaks, tight moments, age.

Like the records, these count a match that is stored under several seasons once,
by its row of the highest season, and leave out players against themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.functions.scores import score_sets, sets_won
from deuce.operators.dedup import latest_per_key
from deuce.operators.reshape import unpivot_roles

MATCH = ["tourney_id", "match_num"]


def winning_streaks(matches: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Each player's longest run of matches won in a row, the earliest of equally long ones.

    Wins with the same number of earlier losses form a run.  Losses are numbered
    within a player's year, and the years' totals are added up, so no task sorts
    a whole career.
    """
    dated = tournaments.where("tourney_date is not null").select("tourney_id", "tourney_date")
    played = (
        latest_per_key(matches, MATCH, ["season"], ["winner_id", "loser_id"])
        .where("winner_id <> loser_id")
        .join(dated, "tourney_id")
        .withColumns({"year": F.year("tourney_date"), "win": F.lit(0), "loss": F.lit(1)})
    )
    roles = {"winner": {"player_id": "winner_id", "lost": "win"}, "loser": {"player_id": "loser_id", "lost": "loss"}}
    sides = unpivot_roles(played, roles, keep=["year", "tourney_date", *MATCH], role_column=None)

    career = Window.partitionBy("player_id").orderBy("year")
    years = sides.groupBy("player_id", "year").agg(F.sum("lost").alias("losses"))
    years = years.select("player_id", "year", (F.sum("losses").over(career) - F.col("losses")).alias("before"))
    in_year = Window.partitionBy("player_id", "year").orderBy("tourney_date", "match_num", "tourney_id")
    runs = (
        sides.withColumn("losses", F.sum("lost").over(in_year))
        .join(years, ["player_id", "year"])
        .where("lost = 0")
        .withColumn("at", F.struct("tourney_date", "match_num", "tourney_id"))
        .groupBy("player_id", (F.col("before") + F.col("losses")).alias("run"))
        .agg(F.count(F.lit(1)).alias("streak"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    longest = runs.groupBy("player_id").agg(F.max_by(F.struct("streak", "first", "last"), F.struct("streak", -F.col("run"))).alias("best"))
    return (
        years.select("player_id")
        .distinct()
        .join(players.select("player_id", "name"), "player_id")
        .join(longest, "player_id", "left")
        .select(
            "player_id",
            "name",
            F.coalesce("best.streak", F.lit(0)).cast("long").alias("streak"),
            F.col("best.first.tourney_id").alias("first_tourney_id"),
            F.col("best.first.tourney_date").alias("first_date"),
            F.col("best.last.tourney_id").alias("last_tourney_id"),
            F.col("best.last.tourney_date").alias("last_date"),
        )
    )


def pressure_records(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Break points, tie-breaks and deciding sets of every stored player, played and won.

    A role's break points count only where faced and saved are both known.  A
    deciding set is the last possible one of a match that was played to its end.
    """
    points = [f"{role}_break_points_{kind}" for role in ("winner", "loser") for kind in ("faced", "saved")]
    sets = score_sets(F.col("score"))
    finished = ~F.exists("sets", lambda s: s.isNull())
    decider = F.filter(F.array(F.when(finished, F.get("sets", F.try_subtract("best_of", F.lit(1))))), lambda s: s["won"] != s["lost"])
    rows = (
        latest_per_key(matches, MATCH, ["season"], ["winner_id", "loser_id", "score", "best_of", *points])
        .where("winner_id <> loser_id")
        .withColumn("sets", sets)
        .withColumns({"tiebreaks": F.filter("sets", lambda s: s["tiebreak"] & (s["won"] != s["lost"])), "deciders": decider})
    )

    def side(own: str, other: str) -> Column:
        fields = {"player_id": F.col(f"{own}_id")}
        for who, faced, kept in ((own, "bp_faced", "bp_saved"), (other, "bp_chances", "bp_missed")):
            all_points, saved = (F.col(f"{who}_break_points_{kind}").cast("long") for kind in ("faced", "saved"))
            fields |= {faced: F.when(saved.isNotNull(), all_points), kept: F.when(all_points.isNotNull(), saved)}
        for kind in ("tiebreaks", "deciders"):
            played, won = F.size(kind), sets_won(F.col(kind))
            fields |= {kind: played, f"{kind}_won": won if own == "winner" else played - won}
        return F.struct(*[c.alias(name) for name, c in fields.items()])

    sides = rows.select(F.inline(F.array(side("winner", "loser"), side("loser", "winner"))))
    totals = sides.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in sides.columns[1:]])
    totals = totals.withColumn("bp_converted", F.col("bp_chances") - F.col("bp_missed"))
    counts = ["bp_faced", "bp_saved", "bp_chances", "bp_converted", "tiebreaks", "tiebreaks_won", "deciders", "deciders_won"]
    return players.select("player_id", "name").join(totals, "player_id", "left").select(
        "player_id", "name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def age_curve(typed: DataFrame) -> DataFrame:
    """Share of matches won at each age, and how the same players change by the next age.

    ``typed`` has the typed rows of the seasons to count, because stored players
    have no age.  Players weigh the same in the change, however much they play.
    """
    ages = ["winner_age", "loser_age"]
    played = typed.groupBy("season", *MATCH, "winner_id", "loser_id").agg(*[F.min(a).alias(a) for a in ages])
    played = latest_per_key(played, MATCH, ["season"], ["winner_id", "loser_id", *ages]).where("winner_id <> loser_id")
    roles = {
        "winner": {"player_id": "winner_id", "age": "winner_age", "won": "win"},
        "loser": {"player_id": "loser_id", "age": "loser_age", "won": "loss"},
    }
    sides = unpivot_roles(played.withColumns({"win": F.lit(1), "loss": F.lit(0)}), roles, role_column=None)
    at_age = (
        sides.where("age is not null")
        .groupBy("player_id", F.floor("age").cast("long").alias("age"))
        .agg(F.count(F.lit(1)).alias("appearances"), F.sum("won").alias("won"))
        .withColumn("share", F.col("won") / F.col("appearances"))
    )
    later = at_age.select("player_id", (F.col("age") - 1).alias("age"), F.col("share").alias("next_share"))
    return (
        at_age.join(later, ["player_id", "age"], "left")
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("appearances").alias("appearances"),
            (F.sum("won") / F.sum("appearances")).alias("win_share"),
            F.count("next_share").alias("players_next"),
            F.avg(F.col("next_share") - F.col("share")).alias("change_next"),
        )
    )
