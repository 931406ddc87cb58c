"""Streaks, tight moments, ages and implausible numbers on hand-computed cases made up for the test."""

from __future__ import annotations

import datetime

from deuce.plans.model import STORED_STATS
from deuce.plans.performance import age_curve, pressure_records, winning_streaks
from deuce.plans.plausibility import implausible_matches

SCHEMA = "season int, tourney_id string, match_num int, winner_id string, loser_id string, score string, best_of int, "
SCHEMA += ", ".join(f"{s} int" for s in STORED_STATS)


def stored(spark, rows):
    """Matches from (season, tournament, number, winner, loser, score, best_of, {count: value})."""
    return spark.createDataFrame([(*r[:7], *[(r[7] if len(r) > 7 else {}).get(s) for s in STORED_STATS]) for r in rows], SCHEMA)


def people(spark, ids):
    return spark.createDataFrame([(i, i.upper()) for i in ids], "player_id string, name string")


def test_streaks_cross_years_and_the_earliest_longest_counts(spark):
    days = {"t1": datetime.date(2000, 5, 1), "t2": datetime.date(2000, 12, 30), "t3": datetime.date(2001, 1, 8), "t4": None}
    tournaments = spark.createDataFrame(list(days.items()), "tourney_id string, tourney_date date")
    wins = [("t1", 1, "b", "a"), ("t1", 2, "a", "b"), ("t2", 1, "a", "b"), ("t3", 1, "a", "c"), ("t3", 2, "b", "a")]
    wins += [("t3", n, "a", "b") for n in (3, 4, 5)] + [("t3", 6, "a", "a"), ("t4", 1, "a", "b"), ("t4", 2, "d", "a")]
    matches = stored(spark, [(2001, *w, None, 3) for w in wins] + [(2000, "t2", 1, "b", "a", None, 3)])
    found = {r[0]: tuple(r)[2:] for r in winning_streaks(matches, tournaments, people(spark, "abcd")).collect()}
    assert found == {
        "a": (3, "t1", days["t1"], "t3", days["t3"]),
        "b": (1, "t1", days["t1"], "t1", days["t1"]),
        "c": (0, None, None, None, None),
    }


def test_tight_moments(spark):
    points = {"winner_break_points_faced": 5, "winner_break_points_saved": 3, "loser_break_points_faced": 9}
    rows = [
        (2000, "t", 1, "a", "b", "7-6(5) 6-7 [10-8]", 3, points),
        (2000, "t", 2, "b", "a", "6-4 3-6 2-1 RET", 3),
        (2000, "t", 3, "b", "a", "6-6(3) 6-0", 3),
    ]
    found = {r[0]: tuple(r)[2:] for r in pressure_records(stored(spark, rows), people(spark, "abc")).collect()}
    assert found == {"a": (5, 3, 0, 0, 3, 2, 1, 1), "b": (0, 0, 5, 2, 3, 1, 1, 0), "c": (0,) * 8}


def test_change_with_age_weighs_players_alike(spark):
    rows = [(2000, "t", 1, "a", "b", 20.9, None), (2000, "t", 1, "a", "b", 21.0, None), (2001, "u", 1, "b", "a", 30.0, 21.5)]
    rows += [(2001, "u", 2, "a", "b", 21.5, 30.0), (2000, "u", 2, "b", "a", 29.0, 20.0)]
    typed = spark.createDataFrame(rows, "season int, tourney_id string, match_num int, winner_id string, loser_id string, winner_age double, loser_age double")
    found = sorted(map(tuple, age_curve(typed).collect()))
    assert found == [(20, 1, 1, 1.0, 1, -0.5), (21, 1, 2, 0.5, 0, None), (30, 1, 2, 0.5, 0, None)]


def test_rules_that_numbers_break(spark):
    good = {"winner_serve_points": 60, "winner_first_serve_in": 40, "winner_first_serve_won": 30, "winner_second_serve_won": 10, "winner_aces": 5}
    bad = good | {"winner_first_serve_in": 61, "winner_aces": 41, "winner_double_faults": -2, "loser_break_points_saved": 2, "loser_break_points_faced": 1}
    rows = [
        (2000, "t", 1, "a", "b", "6-4 6-4", 3, good),
        (2000, "t", 2, "a", "b", "6-4 RET", 3, bad),
        (2000, "t", 3, "a", "a", "6-4 4-6", 3),
        (2000, "t", 4, "a", "b", "6-4", None),
        (2000, "t", 5, "a", "b", None, 3),
    ]
    found = sorted((r.match_num, r.role, r.rule) for r in implausible_matches(stored(spark, rows)).collect())
    assert found == [
        (2, "loser", "break_points"), (2, "winner", "aces"), (2, "winner", "first_in"), (2, "winner", "negative"),
        (2, "winner", "second_serves"), (3, "match", "same_player"), (3, "match", "sets"),
    ]
