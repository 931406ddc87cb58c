"""Load semantics on a hand-computed case and on the smallest test tables.

The five raw match rows below are made up for the test: two season files,
one repeated row, players with missing heights, hands and ages.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deuce.plans import jobs, records
from deuce.plans.model import TABLES
from deuce.plans.tables import SeasonTables
from deuce.session import joins_within_buckets, stage_table
from deuce.sources.feed import RAW_COLUMNS, quarantine_cells, read_season_csv, scan_feed, typed_rows
from deuce.plans.analysis import height_aces

# id, hand, height, age, rank per player appearance; '-' is missing.
CASE = [
    (2001, "2001-A", "1", ("1", "R", "190", "24.9", "5"), ("2", "U", "-", "24.1", "40"), "12", "3"),
    (2001, "2001-A", "1", ("1", "R", "190", "24.9", "5"), ("2", "U", "-", "24.1", "40"), "12", "3"),
    (2001, "2001-A", "2", ("1", "R", "190", "24.9", "5"), ("3", "L", "180", "30.5", "-"), "-", "-"),
    (2002, "2002-A", "1", ("2", "R", "185", "25.1", "20"), ("4", "-", "175", "19.0", "90"), "8", "1"),
    (2002, "2002-A", "2", ("4", "-", "175", "19.0", "90"), ("5", "R", "200", "-", "60"), "2", "15"),
]


def _raw_case(spark):
    rows = []
    for season, tid, num, w, l, wace, lace in CASE:
        cell = {c: None for c in RAW_COLUMNS}
        cell.update(tourney_id=tid, tourney_name="Open " + tid, tourney_date=f"{season}0105", match_num=num, draw_size="32")
        for prefix, (pid, hand, ht, age, rank) in (("winner_", w), ("loser_", l)):
            cell.update({
                prefix + "id": pid, prefix + "name": "Player " + pid, prefix + "hand": hand, prefix + "ht": ht,
                prefix + "ioc": "AAA", prefix + "age": age, prefix + "rank": rank, prefix + "rank_points": rank,
            })
        cell.update(w_ace=wace, l_ace=lace)
        rows.append((f"matches_{season}.csv", *[cell[c] for c in RAW_COLUMNS]))
    schema = "file_name string, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    # '-' stands for a missing cell, as the feed's 'NA'.
    return spark.createDataFrame([tuple("NA" if v == "-" else v for v in r) for r in rows], schema)


def test_matches_meet_tournaments_without_a_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        columns = ["tourney_name"]
        details = SeasonTables(_raw_case(spark)).details(sort=False, columns=columns)
        plan = details._jdf.queryExecution().executedPlan().toString()
        rows = details.orderBy(*columns).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(tourney_id" not in plan
    assert [tuple(r) for r in rows] == [("Open 2001-A",), ("Open 2001-A",), ("Open 2002-A",), ("Open 2002-A",)]


def test_matches_meet_rankings_without_a_shuffle(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        details = SeasonTables(_raw_case(spark)).details(sort=False, columns=["season", "winner_rank", "loser_rank"])
        with joins_within_buckets(spark):
            plan = details._jdf.queryExecution().executedPlan().toString()
            rows = details.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 2 and "hashpartitioning(winner_id" not in plan and "hashpartitioning(loser_id" not in plan
    assert rows == 4


def _without_ids(df, table):
    spec = TABLES[table]
    return sorted(tuple(r) for r in df.select(*[c for c in spec.column_names if c != spec.id_column]).collect())


def _feed_with(spark, **cells):
    """The made-up case with some cells of the 2002 file's first match replaced."""
    here = (F.col("file_name") == "matches_2002.csv") & (F.col("match_num") == "1")
    return _raw_case(spark).withColumns({c: F.when(here, F.lit(v)).otherwise(F.col(c)) for c, v in cells.items()})


def test_replaced_feed_is_read_again_in_one_session(spark, tmp_path):
    path = str(tmp_path / "match_rows.parquet")
    raw = _raw_case(spark)
    raw.write.parquet(path)
    assert jobs.build_players(spark, str(tmp_path)).count() == 5
    raw.filter(F.col("file_name") == "matches_2001.csv").write.mode("overwrite").parquet(path)
    assert jobs.build_players(spark, str(tmp_path)).count() == 3


def test_records_on_the_hand_computed_case(spark):
    tables = SeasonTables(_raw_case(spark))
    matches, rankings = stage_table(tables.fact_rows("matches"), "m"), stage_table(tables.fact_rows("rankings"), "r")
    tournaments, players = stage_table(tables.tournaments, "t"), stage_table(tables.players, "p")
    again = matches.where("season = 2001").withColumn("season", F.lit(2002))
    careers = {r["player_id"]: r for r in records.player_careers(matches.unionByName(again), rankings, tournaments, players).collect()}
    assert {p: (r["wins"], r["losses"]) for p, r in careers.items()} == {"1": (2, 0), "2": (1, 1), "3": (0, 1), "4": (1, 1), "5": (0, 1)}
    assert (careers["2"]["best_rank"], str(careers["2"]["best_rank_date"])) == (20.0, "2002-01-05")
    assert careers["3"]["best_rank"] is None
    pairs = {(r["player_a"], r["player_b"]): (r["a_wins"], r["b_wins_total"]) for r in records.head_to_head(matches.unionByName(again), tournaments, players).collect()}
    assert pairs == {("1", "2"): (1, 0), ("1", "3"): (1, 0), ("2", "4"): (1, 0), ("4", "5"): (1, 0)}
    steps = {(r["player_id"], r["step"]): r["rank_change"] for r in records.ranking_trajectories(rankings, tournaments).collect()}
    assert steps[("2", 1)] is None and steps[("2", 2)] == -20.0 and len(steps) == 6


def test_surface_speed_is_a_ratio_of_sums(spark):
    columns = "season int, surface string, winner_aces int, winner_first_serve_won int, winner_serve_points int, loser_aces int, loser_first_serve_won int, loser_serve_points int"
    rows = [(2001, " Hard", 5, 30, 60, 1, 20, 40), (2001, "hard", 2, 10, 20, None, 1, 1), (2001, "Clay", 0, 0, 0, None, None, None)]
    found = {r["surface"]: tuple(r)[2:] for r in records.surface_speed(spark.createDataFrame(rows, columns)).collect()}
    assert found == {"hard": (3, 120, 8 / 120, 60 / 120), "clay": (1, 0, None, None)}


def test_csv_without_a_header_is_refused_by_name(spark, tmp_path):
    (tmp_path / "matches_2001.csv").write_text("a,b,c\n1,2,3\n")
    with pytest.raises(ValueError, match="matches_2001.csv"):
        read_season_csv(spark, str(tmp_path / "*.csv"))


def test_events_outside_season_keep_missing_ids(spark, tmp_path):
    _feed_with(spark, tourney_date=F.lit("20011230"), tourney_id=F.lit("NA")).write.parquet(str(tmp_path / "match_rows.parquet"))
    found = jobs.events_outside_season(spark, str(tmp_path)).collect()
    assert [(r["season"], r["tourney_id"], str(r["tourney_date"]), r["files"]) for r in found] == [(2002, None, "2001-12-30", 1)]
