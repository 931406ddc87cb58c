"""Stored matches whose numbers cannot all be true."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deuce.functions.scores import score_sets, sets_won
from deuce.plans.model import ROLES, STAT_NAMES


def _serve_rules(role: str) -> dict[str, Column]:
    """What is true of a role's serve counts if they break a rule."""
    n = {stored: F.col(f"{role}_{stored}").cast("long") for _, stored in STAT_NAMES}
    return {
        "negative": reduce(or_, [count < 0 for count in n.values()]),
        "first_in": n["first_serve_in"] > n["serve_points"],
        "first_won": n["first_serve_won"] > n["first_serve_in"],
        "second_serves": n["second_serve_won"] + n["double_faults"] > n["serve_points"] - n["first_serve_in"],
        "aces": n["aces"] > n["first_serve_won"] + n["second_serve_won"],
        "break_points": n["break_points_saved"] > n["break_points_faced"],
    }


def implausible_matches(matches: DataFrame) -> DataFrame:
    """One row per match, role and broken rule; a comparison with a missing value breaks none.

    Role ``match`` has the rules on the whole match: a player against themselves,
    and a complete score in which the winner didn't win the sets needed.  All
    rules are expressions on one row, so nothing is shuffled.
    """
    complete = (F.size("sets") > 0) & ~F.exists("sets", lambda s: s.isNull())
    needed = (F.col("best_of").cast("long") + 1) / 2
    rules = {role: _serve_rules(role) for role, _, _ in ROLES}
    rules["match"] = {
        "same_player": F.col("winner_id") == F.col("loser_id"),
        "sets": complete & (sets_won(F.col("sets")) != needed),
    }
    broken = [
        F.when(found, F.struct(F.lit(role).alias("role"), F.lit(rule).alias("rule")))
        for role, of_role in rules.items()
        for rule, found in of_role.items()
    ]
    return matches.withColumn("sets", score_sets(F.col("score"))).select(
        "season", "tourney_id", "match_num", F.inline(F.array_compact(F.array(*broken)))
    )
