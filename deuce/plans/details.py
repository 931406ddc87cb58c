"""The analysis table: each match with its tournament, players and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.operators.reshape import rename_columns
from deuce.plans.model import ROLES, STAT_NAMES

PLAYER_FIELDS = [("name", "name"), ("hand", "hand"), ("height", "height"), ("ioc", "ioc"), ("birth_year", "birth_year")]

DETAIL_COLUMNS = (
    ["tourney_name", "tourney_level", "tourney_date", "surface", "draw_size", "season"]
    + [f"{tag}_{f}" for tag, _, _ in ROLES for f, _ in PLAYER_FIELDS]
    + ["score", "best_of", "round", "minutes"]
    + [f"{tag}_{stored}" for tag, _, _ in ROLES for _, stored in STAT_NAMES]
    + ["winner_rank", "winner_points", "loser_rank", "loser_points"]
)

SORT_COLUMNS = ("tourney_date", "match_num", "tourney_id", "season")


def _role_players(players: DataFrame, tag: str, with_season: bool) -> DataFrame:
    season = ["season"] if with_season else []
    named = players.select("player_id", *[F.col(src).alias(dst) for src, dst in PLAYER_FIELDS], *season)
    return rename_columns(named, lambda c: c if c == "season" else f"{tag}_{c.removeprefix('player_')}")


def _role_rankings(rankings: DataFrame, tag: str) -> DataFrame:
    named = rankings.select("player_id", "tourney_id", "season", "rank", "points")
    return rename_columns(named, {"player_id": f"{tag}_id", "rank": f"{tag}_rank", "points": f"{tag}_points"})


def match_details(
    matches: DataFrame,
    tournaments: DataFrame,
    players: DataFrame,
    rankings: DataFrame,
    sort: bool = True,
    players_by_season: bool = False,
    columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Join matches to their tournament (inner), both players (inner) and
    both players' rankings at the tournament (left): 42 columns.

    Each dimension is renamed per role before its join, so the self-joins
    never produce ambiguous columns.  With ``players_by_season`` the players
    table has a ``season`` column and each match takes the attributes of its
    own season.  With ``sort`` rows are ordered by tourney_date (NULLs last),
    match_num, then tourney_id and season to settle ties.  Analyses that do
    not need the order should pass ``sort=False`` and skip the global sort.

    Only the tables that ``columns`` come from are joined: a stored match
    always has its tournament and players, and at most one ranking a role, so
    leaving a join out changes no row.  Tournaments and rankings come first:
    tables stored by tournament need fewer shuffles there.
    """
    wanted = {*columns, *(SORT_COLUMNS[:1] if sort else ())}
    t = tournaments.select("tourney_id", "tourney_name", "tourney_level", "tourney_date", "surface", "draw_size")
    joined = matches.join(t, "tourney_id", "inner") if wanted & set(t.columns) else matches
    for tag, _, _ in ROLES:
        if wanted & {f"{tag}_rank", f"{tag}_points"}:
            joined = joined.join(_role_rankings(rankings, tag), [f"{tag}_id", "tourney_id", "season"], "left")
    for tag, _, _ in ROLES:
        keys = [f"{tag}_id", "season"] if players_by_season else [f"{tag}_id"]
        if wanted & {f"{tag}_{field}" for field, _ in PLAYER_FIELDS}:
            joined = joined.join(_role_players(players, tag, players_by_season), keys, "inner")
    return by_date(joined, columns) if sort else joined.select(*columns)


def by_date(details: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
    """The ``columns`` of joined matches, in the order that ``match_details`` describes."""
    date, *others = SORT_COLUMNS
    return details.orderBy(F.asc_nulls_last(date), *others).select(*columns)
