"""Reading season CSV files: by header name, with file-level season pruning."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deuce.plans import jobs
from deuce.plans.load import FeedBatches
from deuce.session import scratch_path
from deuce.sources import RAW_COLUMNS, read_season_csv, read_season_range_csv, scan_feed, typed_rows
from deuce.sources.feed import season_range, store_by_season


def _write(folder: str, season: int, columns: list[str], rows: list[dict]) -> None:
    with open(os.path.join(folder, f"matches_{season}.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(columns) + "\n")
        for r in rows:
            f.write(",".join(r.get(c, "") for c in columns) + "\n")


def test_csv_round_trip_by_header_and_range(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up rows: one season file with reversed column order, one with a
    # missing-value token and a fractional minutes value.
    base = {"tourney_id": "T1", "tourney_name": "Open", "tourney_date": "20010105", "match_num": "1",
            "winner_id": "1", "loser_id": "2", "winner_ht": "NA", "minutes": "90.6"}
    _write(folder, 2001, list(reversed(RAW_COLUMNS)), [base])
    _write(folder, 2002, RAW_COLUMNS, [dict(base, tourney_date="20020105", winner_ht="185")])
    _write(folder, 2003, RAW_COLUMNS, [dict(base, tourney_date="20030230")])
    raw = read_season_csv(spark, os.path.join(folder, "matches_*.csv"))
    assert raw.count() == 3
    typed = {r["season"]: r for r in typed_rows(scan_feed(raw)).collect()}
    assert set(typed) == {2001, 2002}
    assert typed[2001]["winner_ht"] is None and typed[2001]["minutes"] == 90.6 and typed[2001]["tourney_id"] == "T1"
    assert typed[2002]["winner_ht"] == 185.0
    ranged = read_season_range_csv(spark, folder, 2002, 2003)
    assert sorted(r[0] for r in ranged.select("file_name").collect()) == ["matches_2002.csv", "matches_2003.csv"]
    assert read_season_range_csv(spark, folder, 2005, 2004).count() == 0


def test_feed_stored_by_season_opens_only_the_range(spark):
    rows = [(f"matches_{season}.csv", str(k)) for season in (2001, 2002, 2003) for k in range(season - 2000)]
    path = scratch_path(spark, "feed")
    store_by_season(spark.createDataFrame(rows, "file_name string, tourney_id string"), path)
    found = season_range(spark.read.parquet(path), 2002, 2003)
    assert sorted((r["file_name"], r["tourney_id"]) for r in found.collect()) == rows[1:]
    assert {os.path.basename(os.path.dirname(f)) for f in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"season=2002", "season=2003"}


def test_typed_scan_types_each_row_once(spark, tmp_path):
    """Made-up rows; what is returned reads typed cells and parses no text."""
    row = {c: "7" for c in RAW_COLUMNS} | {"file_name": "matches_2001.csv", "tourney_date": "20010105", "w_ace": "NA"}
    rows = [row, row | {"minutes": "1.5e1", "w_ace": "12."}, row | {"minutes": "7d"}, row | {"match_num": "nan"}, row | {"l_ace": "7\n"}]
    spark.createDataFrame(rows).write.parquet(f"{tmp_path}/match_rows.parquet")
    typed = jobs.typed_match_scan(spark, str(tmp_path))
    assert sorted((r["minutes"], r["w_ace"]) for r in typed.select("minutes", F.coalesce("w_ace", F.lit(-1.0)).alias("w_ace")).collect()) == [(7.0, -1.0), (15.0, 12.0)]
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan and "cast(" not in plan


def test_repeats_are_removed_without_a_shuffle(spark):
    """Made-up rows of three tournaments, each row twice."""
    row = {c: "7" for c in RAW_COLUMNS} | {"file_name": "matches_2001.csv", "tourney_date": "20010105"}
    rows = [row | {"tourney_id": t} for t in ("2001-1", "2001-2", "2001-3")]
    distinct = FeedBatches(spark.createDataFrame(rows + rows), stage=True).by_tournament.distinct()
    assert "Exchange" not in distinct._jdf.queryExecution().executedPlan().toString()
    assert distinct.count() == 3
