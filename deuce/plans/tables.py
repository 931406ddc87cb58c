"""The stored tables of a season load, built lazily without writing.

``SeasonTables`` gives the same rows a load into an empty warehouse stores,
as DataFrames in one plan.  Analyses use it directly, so they read the
feed once and need no warehouse; the warehouse jobs in ``load`` write the
same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.operators.keys import assign_consecutive_ids
from deuce.plans.details import DETAIL_COLUMNS, SORT_COLUMNS, by_date, match_details
from deuce.plans.load import FeedBatches, winning_rows
from deuce.plans.model import TABLES
from deuce.session import joins_within_buckets, stage_table
from deuce.sources.feed import season_range


class SeasonTables:
    """Tables of loading the seasons [first, last] of ``raw`` into an empty warehouse."""

    def __init__(self, raw: DataFrame, first: int = 1991, last: int = 2023):
        self.feed = FeedBatches(season_range(raw, first, last), by=["season"], stage=True)

    @cached_property
    def report(self) -> DataFrame:
        """The per-season load report; small, computed once and checkpointed."""
        return self.feed.report().drop("raw_rows").checkpoint(eager=True)

    @cached_property
    def accepted(self) -> DataFrame:
        """Seasons without untypeable rows or rule violations."""
        return self.report.filter(F.col("status") == "loaded").select("season")

    @cached_property
    def _rows(self) -> dict[str, DataFrame]:
        return winning_rows(self.feed, self.accepted, ["season"])

    @property
    def tournaments(self) -> DataFrame:
        return TABLES["tournaments"].conform(self._rows["tournaments"])

    @cached_property
    def players(self) -> DataFrame:
        """Staged, since both roles join it and Spark sends a small stored table to every task."""
        return stage_table(TABLES["players"].conform(self._rows["players"]), "players")

    def fact_rows(self, table: str) -> DataFrame:
        """Fact rows of the accepted seasons, without surrogate ids."""
        return TABLES[table].conform(self._rows[table])

    def fact(self, table: str, start_after: int = 0) -> DataFrame:
        """A fact table with consecutive ids in key order (checkpointed)."""
        spec = TABLES[table]
        return assign_consecutive_ids(self.fact_rows(table), list(spec.key), spec.id_column, start_after).select(*spec.column_names)

    def player_season_rows(self) -> DataFrame:
        """Every accepted season's players batch: season plus the player columns."""
        batch = self.feed.batches["players"].join(F.broadcast(self.accepted), "season", "left_semi")
        return TABLES["players"].conform(batch, keep=["season"])

    def details(self, sort: bool = True, as_of_season: bool = False, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
        """The analysis table; with ``sort`` it is stored first, since Spark runs a sort's input twice."""
        if sort:
            return by_date(self.stored_details(as_of_season, [*columns, *SORT_COLUMNS]), columns)
        players = self.player_season_rows() if as_of_season else self.players
        # Untouched tournament ids keep the tables' buckets, which saves shuffles where they join.
        by_tournament = {n: TABLES[n].conform(self._rows[n], whole=["tourney_id"]) for n in ("matches", "tournaments", "rankings")}
        return match_details(
            by_tournament["matches"],
            by_tournament["tournaments"],
            players,
            by_tournament["rankings"],
            sort=False,
            players_by_season=as_of_season,
            columns=columns,
        )

    def stored_details(self, as_of_season: bool = False, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
        """The unsorted analysis table, joined once; only players can need a shuffle."""
        joined = self.details(sort=False, as_of_season=as_of_season, columns=list(dict.fromkeys(columns)))
        with joins_within_buckets(joined.sparkSession):
            return stage_table(joined, "details")
