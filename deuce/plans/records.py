"""Records over the stored tables: careers, head-to-heads, rankings over time, court speed.

Each function takes the stored tables and returns one table.  A match or ranking
that is stored under several seasons, because late-December events appear in two
files, counts once, by its row of the highest season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deuce.operators.dedup import latest_per_key


def surface_name(surface: Column) -> Column:
    """A surface in lower case without outer spaces."""
    return F.lower(F.trim(surface))


def counted_matches(matches: DataFrame) -> DataFrame:
    """Each match once: tourney_id, match_num, season, winner_id, loser_id, round."""
    return latest_per_key(matches, ["tourney_id", "match_num"], ["season"], ["season", "winner_id", "loser_id", "round"])


def head_to_head(matches: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Matches won each way by every pair of players, per surface and in total."""
    a, b = F.least("winner_id", "loser_id"), F.greatest("winner_id", "loser_id")
    won = F.col("winner_id") == F.col("player_a")
    surfaces = tournaments.select("tourney_id", surface_name(F.col("surface")).alias("surface"))
    records = (
        counted_matches(matches)
        .where("winner_id <> loser_id")
        .join(surfaces, "tourney_id")
        .select(a.alias("player_a"), b.alias("player_b"), "surface", "winner_id")
        .groupBy("player_a", "player_b", "surface")
        .agg(F.count_if(won).alias("a_wins"), F.count_if(~won).alias("b_wins"))
    )
    pair = Window.partitionBy("player_a", "player_b")
    records = records.withColumns({f"{w}_total": F.sum(w).over(pair) for w in ("a_wins", "b_wins")})
    for side in ("a", "b"):
        records = records.join(players.select(F.col("player_id").alias(f"player_{side}"), F.col("name").alias(f"name_{side}")), f"player_{side}")
    return records.select("player_a", "player_b", "surface", "name_a", "name_b", "a_wins", "b_wins", "a_wins_total", "b_wins_total")


def ranking_trajectories(rankings: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each player's rank and points from one dated tournament to the next, with the changes."""
    rows = latest_per_key(rankings, ["player_id", "tourney_id"], ["season"], ["rank", "points"]).join(
        tournaments.where("tourney_date is not null").select("tourney_id", "tourney_date"), "tourney_id"
    )
    order = Window.partitionBy("player_id").orderBy("tourney_date", "tourney_id")
    return rows.select(
        "player_id",
        "tourney_id",
        "tourney_date",
        F.row_number().over(order).alias("step"),
        "rank",
        "points",
        (F.col("rank") - F.lag("rank").over(order)).alias("rank_change"),
        (F.col("points") - F.lag("points").over(order)).alias("points_change"),
    )


def player_careers(matches: DataFrame, rankings: DataFrame, tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Per player: active seasons, wins, losses, titles, and the best rank with its first date."""
    roles = F.explode(
        F.array(
            F.struct(F.col("winner_id").alias("player_id"), F.lit(True).alias("won")),
            F.struct(F.col("loser_id").alias("player_id"), F.lit(False).alias("won")),
        )
    ).alias("side")
    careers = (
        counted_matches(matches)
        .select("season", "round", roles)
        .select("season", "round", "side.*")
        .groupBy("player_id")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count_if(F.col("won")).alias("wins"),
            F.count_if(~F.col("won")).alias("losses"),
            F.count_if(F.col("won") & (F.col("round") == "F")).alias("titles"),
        )
    )
    dated = rankings.where("rank is not null").join(tournaments.select("tourney_id", "tourney_date"), "tourney_id", "left")
    best = F.min(F.struct("rank", F.col("tourney_date").isNull().alias("undated"), "tourney_date")).alias("best")
    return (
        careers.join(players.select("player_id", "name"), "player_id")
        .join(dated.groupBy("player_id").agg(best), "player_id", "left")
        .select(
            "player_id", "name", "first_season", "last_season", "wins", "losses", "titles",
            F.col("best.rank").alias("best_rank"), F.col("best.tourney_date").alias("best_rank_date"),
        )
    )


def surface_speed(details: DataFrame) -> DataFrame:
    """Aces and first-serve points won per service point, by season and surface.

    ``details`` has a row per match with both roles' aces, first_serve_won and serve_points.
    """
    stats = ["aces", "first_serve_won", "serve_points"]
    sides = F.explode(F.array(*[F.struct(*[F.col(f"{t}_{s}").cast("long").alias(s) for s in stats]) for t in ("winner", "loser")]))
    rows = details.select("season", surface_name(F.col("surface")).alias("surface"), sides.alias("side")).select("season", "surface", "side.*")
    points = F.col("serve_points")
    return (
        rows.na.drop("any")
        .groupBy("season", "surface")
        .agg(F.count(F.lit(1)).alias("appearances"), *[F.sum(s).alias(s) for s in stats])
        .select(
            "season", "surface", "appearances", "serve_points",
            F.when(points != 0, F.col("aces") / points).alias("aces_per_point"),
            F.when(points != 0, F.col("first_serve_won") / points).alias("first_won_per_point"),
        )
    )
