"""Analyses of the match-details table: profiles, correlations, regressions.

Two questions drive them: do taller players serve more aces (per season
and role), and how first-serve points won follow first serves in (pooled).
Each regression input is the analysis table turned into one row per match
and role, with rows missing either value dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deuce.operators.distribution import auto_bins, gaussian_kde, histogram, long_values
from deuce.operators.profiling import correlation_matrix, describe_categorical, describe_numeric, pearson, profile_columns
from deuce.operators.regression import bootstrap_band, bootstrap_replicates, ols_fit, regression_line, residual_moments, scatter_counts
from deuce.operators.reshape import numeric_columns, unpivot_roles

ROLE_TAGS = ("winner", "loser")
FIRST_SERVE = ("first_serve_in", "first_serve_won")


def role_rows(details: DataFrame, fields: Sequence[str], keep: Sequence[str] = (), tag: str = "type") -> DataFrame:
    """One row per match and role of ``<role>_<field>`` columns, tagged
    'winner' or 'loser'; rows with a NULL field are dropped."""
    roles = {t: {f: f"{t}_{f}" for f in fields} for t in ROLE_TAGS}
    rows = unpivot_roles(details, roles, keep=keep, role_column=tag)
    return rows.na.drop(how="any", subset=list(fields))


def height_aces(details: DataFrame, keep: Sequence[str] = ("season",)) -> DataFrame:
    return role_rows(details, ["height", "aces"], keep=keep).na.drop(how="any", subset=list(keep))


def first_serve(details: DataFrame) -> DataFrame:
    return role_rows(details, list(FIRST_SERVE))


def numeric_detail_columns(details: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c in numeric_columns(details) if c not in exclude]


def fits_by(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return ols_fit(rows, "height", "aces", by)


def first_serve_fit(rows: DataFrame) -> DataFrame:
    """Pooled fit of first_serve_won on first_serve_in, with Pearson r."""
    x, y = F.col("first_serve_in").cast("double"), F.col("first_serve_won").cast("double")
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        pearson(y, x).alias("r"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )


def band(rows: DataFrame, x: str, y: str, by: Sequence[str], pad: float, replicates: int = 1000, seed: int = 0) -> DataFrame:
    fits = ols_fit(rows, x, y, by)
    reps = bootstrap_replicates(rows, x, y, by, replicates=replicates, seed=seed)
    return bootstrap_band(reps, fits, residual_moments(rows, x, y, fits, by), by, points=100, pad=pad)


def first_serve_margins(rows: DataFrame) -> DataFrame:
    return long_values(rows, list(FIRST_SERVE))


def first_serve_histograms(rows: DataFrame) -> DataFrame:
    return histogram(first_serve_margins(rows))


def first_serve_kde(rows: DataFrame) -> DataFrame:
    values = first_serve_margins(rows)
    return gaussian_kde(values, auto_bins(values), points=200)


def describe(details: DataFrame, by: Sequence[str] = (), approx: bool = False) -> DataFrame:
    return describe_numeric(details, numeric_detail_columns(details, exclude=by), by=by, approx=approx)


def correlations(details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return correlation_matrix(details, numeric_detail_columns(details, exclude=by), by=by)


def full_analysis(details: DataFrame) -> dict[str, DataFrame]:
    """Every summary and fitted line of an analysis table, by name.

    ``details`` is read many times, so it should be a stored table.
    """
    heights = ols_fit(height_aces(details), "height", "aces", ["season", "type"])
    return {
        "column_profile": profile_columns(details),
        "numeric_summary": describe(details),
        "categorical_summary": describe_categorical(details),
        "correlations": correlations(details),
        "height_lines": regression_line(heights, ["season", "type"], points=100),
        "first_serve_line": regression_line(first_serve_fit(first_serve(details)), points=100, pad=0.05),
    }


__all__ = [
    "band",
    "correlations",
    "describe",
    "first_serve",
    "first_serve_fit",
    "full_analysis",
    "first_serve_histograms",
    "first_serve_kde",
    "fits_by",
    "height_aces",
    "regression_line",
    "role_rows",
    "scatter_counts",
]
