"""Reading match scores such as ``7-6(5) 3-6 [10-8]``, written from the winner's side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A set in games, with the loser's tie-break points or not, or a match tie-break in points.
SET_PATTERN = r"(\d+-\d+(\(\d+\))?|\[\d+-\d+\])"


def score_sets(score: Column) -> Column:
    """One struct (won, lost, tiebreak) for each white-space separated part of a score.

    Parts that aren't sets, such as ``RET``, are null; a missing score has no parts.
    """

    def read(part: Column) -> Column:
        won, lost = (F.regexp_extract(part, p, 1).cast("double") for p in (r"(\d+)-", r"-(\d+)"))
        tiebreak = part.rlike(r"[(\[]") | part.isin("7-6", "6-7")
        return F.when(part.rlike(f"^{SET_PATTERN}$"), F.struct(won.alias("won"), lost.alias("lost"), tiebreak.alias("tiebreak")))

    return F.transform(F.regexp_extract_all(F.coalesce(score, F.lit("")), F.lit(r"\S+"), F.lit(0)), read)


def sets_won(sets: Column) -> Column:
    """How many of ``sets`` the match winner won; more games win a set."""
    return F.size(F.filter(sets, lambda s: s["won"] > s["lost"]))
