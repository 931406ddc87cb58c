"""The tennis model: stored-table specs and the four season batches.

A *batch* is what one season file (or one delivery of it) contributes to a
stored table.  Batches of many files are built together: every builder
takes typed rows carrying batch-identifying columns ``by`` (the season, or
the season and the delivery) and returns distinct rows per batch, so one
distributed job builds all seasons at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.functions.parsing import birth_year_from_age, round_to_int
from deuce.operators.constraints import Column, ForeignKey, TableSpec
from deuce.operators.dedup import mode_per_group
from deuce.operators.reshape import unpivot_roles

# Raw serve-statistic suffixes and their stored names, in stored order.
STAT_NAMES = [
    ("ace", "aces"),
    ("df", "double_faults"),
    ("svpt", "serve_points"),
    ("1stIn", "first_serve_in"),
    ("1stWon", "first_serve_won"),
    ("2ndWon", "second_serve_won"),
    ("SvGms", "service_games"),
    ("bpSaved", "break_points_saved"),
    ("bpFaced", "break_points_faced"),
]

# Role tag, prefix of the player columns, prefix of the serve counts.
ROLES = [("winner", "winner_", "w_"), ("loser", "loser_", "l_")]

STORED_STATS = [f"{role}_{stored}" for role, _, _ in ROLES for _, stored in STAT_NAMES]

TOURNAMENTS = TableSpec(
    name="tournaments",
    columns=(
        Column("tourney_id", "string", True),
        Column("tourney_name", "string", True),
        Column("tourney_level", "string"),
        Column("tourney_date", "date"),
        Column("surface", "string"),
        Column("draw_size", "int"),
    ),
    key=("tourney_id",),
    max_length={"tourney_id": 255, "tourney_name": 255, "tourney_level": 255, "surface": 255},
)

PLAYERS = TableSpec(
    name="players",
    columns=(
        Column("player_id", "string", True),
        Column("name", "string", True),
        Column("hand", "string"),
        Column("height", "double"),
        Column("ioc", "string", True),
        Column("birth_year", "int"),
    ),
    key=("player_id",),
    max_length={"player_id": 15, "name": 255, "hand": 5, "ioc": 5},
    allowed={"hand": ("R", "L", "A", "U")},
)

MATCHES = TableSpec(
    name="matches",
    columns=(
        Column("match_id", "bigint", True),
        Column("season", "int", True),
        Column("tourney_id", "string", True),
        Column("match_num", "int", True),
        Column("winner_id", "string", True),
        Column("loser_id", "string", True),
        Column("score", "string"),
        Column("best_of", "int"),
        Column("round", "string"),
        Column("minutes", "int"),
        *[Column(c, "int") for c in STORED_STATS],
    ),
    key=("season", "tourney_id", "match_num"),
    max_length={"tourney_id": 255, "winner_id": 15, "loser_id": 15, "score": 255, "round": 50},
    id_column="match_id",
    partition_by=("season",),
    foreign_keys=(
        ForeignKey("tourney_id", "tournaments", "tourney_id"),
        ForeignKey("winner_id", "players", "player_id"),
        ForeignKey("loser_id", "players", "player_id"),
    ),
)

RANKINGS = TableSpec(
    name="rankings",
    columns=(
        Column("ranking_id", "bigint", True),
        Column("season", "int", True),
        Column("tourney_id", "string", True),
        Column("player_id", "string", True),
        Column("rank", "double"),
        Column("points", "double"),
    ),
    key=("season", "tourney_id", "player_id"),
    max_length={"tourney_id": 255, "player_id": 15},
    id_column="ranking_id",
    partition_by=("season",),
    foreign_keys=(
        ForeignKey("tourney_id", "tournaments", "tourney_id"),
        ForeignKey("player_id", "players", "player_id"),
    ),
)

TABLES = {t.name: t for t in (TOURNAMENTS, PLAYERS, MATCHES, RANKINGS)}
DIMENSIONS = ("tournaments", "players")
FACTS = ("matches", "rankings")


def tournament_batches(typed: DataFrame, by: Sequence[str] = ("season",)) -> DataFrame:
    """Distinct tournament rows per batch; draw size rounded halves-to-even."""
    return typed.select(
        *by,
        "tourney_id",
        "tourney_name",
        "tourney_level",
        "tourney_date",
        "surface",
        round_to_int(F.col("draw_size")).alias("draw_size"),
    ).distinct()


def player_appearances(typed: DataFrame, keep: Sequence[str] = ("season",)) -> DataFrame:
    """One row per player appearance (both roles of every match row)."""
    roles = {
        tag: {
            "player_id": f"{p}id",
            "name": f"{p}name",
            "hand": f"{p}hand",
            "height": f"{p}ht",
            "ioc": f"{p}ioc",
            "age": f"{p}age",
        }
        for tag, p, _ in ROLES
    }
    return unpivot_roles(typed, roles, keep=keep, role_column=None)


def season_birth_years(typed: DataFrame, by: Sequence[str] = ("season",)) -> DataFrame:
    """Per batch: the most frequent season minus whole years of age over all
    appearances (repeats included), lowest on a tie, and the ages counted."""
    apps = player_appearances(typed, keep=list(dict.fromkeys([*by, "season"])))
    years = apps.select(*by, birth_year_from_age(F.col("season"), F.col("age")).alias("birth_year"))
    return mode_per_group(years, by, "birth_year", count_alias="ages")


def player_birth_years(typed: DataFrame) -> DataFrame:
    """Per (season, player): the player's own modal birth year and ages counted."""
    apps = player_appearances(typed).filter(F.col("player_id").isNotNull())
    years = apps.select("season", "player_id", birth_year_from_age(F.col("season"), F.col("age")).alias("birth_year"))
    return mode_per_group(years, ["season", "player_id"], "birth_year", count_alias="ages")


def player_batches(typed: DataFrame, by: Sequence[str] = ("season",)) -> DataFrame:
    """Distinct player rows per batch, every row carrying the batch's modal
    birth year (also rows without an age)."""
    apps = player_appearances(typed, keep=list(dict.fromkeys([*by, "season"])))
    people = apps.select(*by, "player_id", "name", "hand", "height", "ioc").distinct()
    modes = season_birth_years(typed, by).select(*by, "birth_year")
    # One row per batch: a few dozen seasons or deliveries at any data size.
    return people.join(F.broadcast(modes), list(by), "left").select(*by, "player_id", "name", "hand", "height", "ioc", "birth_year")


def ranking_batches(typed: DataFrame, by: Sequence[str] = ("season",)) -> DataFrame:
    """Distinct (tournament, player, rank, points) rows per batch, both roles."""
    roles = {
        tag: {"player_id": f"{p}id", "rank": f"{p}rank", "points": f"{p}rank_points"}
        for tag, p, _ in ROLES
    }
    keep = list(dict.fromkeys([*by, "season", "tourney_id"]))
    return unpivot_roles(typed, roles, keep=keep, role_column=None).distinct()


def match_batches(typed: DataFrame, by: Sequence[str] = ("season",)) -> DataFrame:
    """Distinct match rows per batch, serve counts renamed and rounded."""
    stats = [
        round_to_int(F.col(f"{raw_prefix}{raw}")).alias(f"{tag}_{stored}")
        for tag, _, raw_prefix in ROLES
        for raw, stored in STAT_NAMES
    ]
    extra = [c for c in ["season"] if c not in by]
    return typed.select(
        *by,
        *extra,
        "tourney_id",
        "match_num",
        "winner_id",
        "loser_id",
        "score",
        round_to_int(F.col("best_of")).alias("best_of"),
        "round",
        round_to_int(F.col("minutes")).alias("minutes"),
        *stats,
    ).distinct()


BATCH_BUILDERS = {
    "tournaments": tournament_batches,
    "players": player_batches,
    "rankings": ranking_batches,
    "matches": match_batches,
}
