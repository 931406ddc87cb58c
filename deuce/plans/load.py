"""Validated loads of season files into the warehouse.

``FeedBatches`` types a set of raw rows once and builds, for every batch
(one season, or one delivered file), the four table batches, the typing
failures and the rule violations.  ``apply_batches`` then writes the
accepted batches: dimension rows by key, the latest batch winning, and whole
fact seasons by partition.  The same code serves a full load of all seasons,
a reload of re-sent files and each micro-batch of a file stream; only the
batch identity and the order in which batches win differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.operators.constraints import check_foreign_key, rule_summary
from deuce.operators.dedup import latest_per_key
from deuce.plans.model import BATCH_BUILDERS, DIMENSIONS, FACTS, TABLES
from deuce.session import stage_clustered, stage_table
from deuce.sources.feed import scan_feed, season_range, typed_rows
from deuce.warehouse.store import Warehouse

TABLE_ORDER = ("tournaments", "players", "rankings", "matches")
REPORT_COLUMNS = ["status", "bad_rows", "violations", "tournaments", "players", "rankings", "matches"]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class FeedBatches:
    """Typed rows, batches and validation results of raw feed rows.

    ``by`` names the columns that identify a batch; ``season`` is always
    one of them.  Columns of ``by`` other than season must be on the raw rows.
    With ``stage`` the typed scan and the four batches are written once as
    Parquet tables under the shared checkpoint folder, at paths of their own, so
    the checks, the report and the joins read them instead of typing the text
    and removing repeats again, and a feed that changes later is read afresh.
    The typed rows (``by_tournament`` is their other name) then lie in buckets of their
    tournament that each task writes for itself. Removing repeats, grouping by tournament and
    joining tournaments read them without a shuffle, and so do all batches but the players', stored alike.
    """

    def __init__(self, raw: DataFrame, by: Sequence[str] = ("season",), stage: bool = False):
        self.by = list(by)
        extra = [c for c in self.by if c != "season"]
        self.scanned = scan_feed(raw, keep=extra)
        if stage:
            self.scanned = stage_clustered(self.scanned, "typed", "tourney_id")
        self.by_tournament = self.typed = typed_rows(self.scanned, keep=extra)
        self.batches = {name: self._batch(name, stage) for name in TABLE_ORDER}
        self._summary: DataFrame | None = None

    def _batch(self, name: str, stage: bool) -> DataFrame:
        batch = BATCH_BUILDERS[name](self.typed, self.by)
        if not stage:
            return batch
        return stage_table(batch, name) if name == "players" else stage_clustered(batch, name, "tourney_id")

    # -- validation ------------------------------------------------------------

    def row_counts(self) -> DataFrame:
        """Per batch: raw rows and raw rows with a cell that cannot be typed."""
        return self.scanned.groupBy(*self.by).agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.size("_failed") > 0).alias("bad_rows"),
        )

    def summary(self) -> DataFrame:
        """Per batch and table: the batch size and every rule's count."""
        if self._summary is None:
            parts = [rule_summary(self.batches[n], TABLES[n], self.by) for n in TABLE_ORDER]
            self._summary = _union(parts)
        return self._summary

    def violations(self) -> DataFrame:
        """Every rule violation of every batch: by, table_name, rule, column_name, violations."""
        return (
            self.summary()
            .select(*self.by, "table_name", F.inline("checks"))
            .filter(F.col("violations") > 0)
            .select(*self.by, "table_name", "rule", "column_name", "violations")
        )

    def batch_sizes(self) -> DataFrame:
        """Per batch: the row count of each of the four table batches."""
        return self.summary().groupBy(*self.by).pivot("table_name", list(TABLE_ORDER)).agg(F.first("rows"))

    def report(self) -> DataFrame:
        """One row per batch with raw rows: status, bad_rows, violations and
        the four batch sizes (counted on typed rows, also when rejected)."""
        summary = self.summary()
        totals = summary.groupBy(*self.by).agg(
            F.sum(F.aggregate("checks", F.lit(0).cast("bigint"), lambda acc, c: acc + c["violations"])).cast("bigint").alias("violations"),
            *[F.max(F.when(F.col("table_name") == n, F.col("rows"))).alias(n) for n in TABLE_ORDER],
        )
        out = self.row_counts().join(totals, self.by, "left")
        zero = F.lit(0).cast("bigint")
        out = out.select(
            *self.by,
            F.col("raw_rows"),
            F.col("bad_rows").cast("bigint").alias("bad_rows"),
            F.coalesce("violations", zero).alias("violations"),
            *[F.coalesce(F.col(n), zero).cast("bigint").alias(n) for n in TABLE_ORDER],
        )
        status = F.when((F.col("bad_rows") == 0) & (F.col("violations") == 0), "loaded").otherwise("rejected")
        return out.select(*self.by, status.alias("status"), *REPORT_COLUMNS[1:], "raw_rows")

    def accepted(self) -> DataFrame:
        """The batches without typing failures or rule violations."""
        return self.report().filter(F.col("status") == "loaded").select(*self.by)

    def foreign_key_violations(self, tournaments: DataFrame, players: DataFrame) -> DataFrame:
        """Fact rows of every batch whose tournament or player is not stored."""
        parents = {"tournaments": tournaments, "players": players}
        return _union([check_foreign_key(self.batches[n], TABLES[n], parents, self.by) for n in FACTS])


def winning_rows(feed: FeedBatches, accepted: DataFrame, order: Sequence[str]) -> dict[str, DataFrame]:
    """The rows accepted batches give the stored tables.

    ``accepted`` lists accepted batches (the ``by`` columns, plus ``order``
    columns when they are not among them).  Dimensions: per key, the row of
    the greatest-ordered accepted batch holding it.  Facts: per season, all
    rows of the greatest-ordered accepted batch of that season.
    """
    by = feed.by
    order = list(order)
    # One row per batch (file or season): small and bounded by the feed's files.
    batches = F.broadcast(accepted.select(*dict.fromkeys([*by, *order])))
    out = {}
    for name in DIMENSIONS:
        spec = TABLES[name]
        rows = feed.batches[name].join(batches, by, "inner")
        out[name] = latest_per_key(rows, list(spec.key), order, [c for c in spec.batch_columns if c not in spec.key])
    others = [c for c in by if c != "season"]
    if others:
        season_winner = latest_per_key(accepted.select(*dict.fromkeys([*by, *order])), ["season"], order, others)
    else:
        season_winner = accepted.select("season").distinct()
    for name in FACTS:
        spec = TABLES[name]
        out[name] = feed.batches[name].join(F.broadcast(season_winner), by, "left_semi").select(*spec.batch_columns)
    out["_seasons"] = season_winner.select("season")
    return out


def apply_batches(warehouse: Warehouse, feed: FeedBatches, accepted: DataFrame, order: Sequence[str]) -> list[int]:
    """Write accepted batches: upsert dimensions, then replace fact seasons.

    Every season whose winning batch is header-only or empty is cleared.
    Returns the seasons whose facts were replaced.
    """
    rows = winning_rows(feed, accepted, order)
    seasons = [r[0] for r in rows["_seasons"].collect()]
    for name in DIMENSIONS:
        warehouse.replace_by_key(name, rows[name])
    for name in FACTS:
        warehouse.replace_partitions(name, rows[name], seasons)
    return seasons


def load_seasons(warehouse: Warehouse, raw: DataFrame, first: int = 1991, last: int = 2023) -> DataFrame:
    """Load the season files of [first, last] into the warehouse.

    Rows are typed once; a season with an untypeable row or any rule
    violation is rejected whole and writes nothing, without blocking other
    seasons.  Accepted seasons upsert tournaments and players (the highest
    season winning per key) and replace their matches and rankings
    partitions.  Every write is idempotent, so rerunning after a stop gives
    the same tables.  Returns the per-season report, already computed.
    """
    feed = FeedBatches(season_range(raw, first, last), by=["season"], stage=True)
    return load_batches(warehouse, feed)


def load_batches(warehouse: Warehouse, feed: FeedBatches) -> DataFrame:
    """Load season batches that are typed already, as ``load_seasons`` does; the per-season report."""
    warehouse.create()
    report = feed.report().drop("raw_rows").checkpoint(eager=True)
    accepted = report.filter(F.col("status") == "loaded").select("season")
    apply_batches(warehouse, feed, accepted, ["season"])
    return report


def apply_deliveries(warehouse: Warehouse, raw: DataFrame, deliveries: DataFrame, order: Sequence[str] = ("delivered_at", "delivery_id")) -> DataFrame:
    """Apply delivered files in arrival order.

    ``raw`` holds the rows of the delivered files with the delivery's
    ``delivery_id``; ``deliveries`` has one row per file (delivery_id,
    season and the ``order`` columns), header-only files included.  A file
    with a typing failure or rule violation changes nothing; an accepted file
    replaces its season's facts (a header-only file clears them) and upserts
    its dimension rows, later arrivals winning whatever their season.
    Returns the per-delivery report (delivery_id, season, status, counts).
    """
    warehouse.create()
    by = ["season", "delivery_id"]
    feed = FeedBatches(raw, by=by, stage=True)
    report = feed.report().checkpoint(eager=True)
    meta = deliveries.select("delivery_id", "season", *[c for c in order if c not in ("delivery_id", "season")])
    failing = report.filter(F.col("status") == "rejected").select("delivery_id")
    accepted = meta.join(failing, "delivery_id", "left_anti")
    apply_batches(warehouse, feed, accepted, order)
    return report
