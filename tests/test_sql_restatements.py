"""Every job with a DuckDB restatement returns the same rows: all of them on
the smallest tables, and on the odd tables (nulls, repeated rows, repeated
keys) those whose results the odd rows change."""

from __future__ import annotations

import os

import pytest

import deuce.plans.jobs as jobs
from deuce.plans.duckdb_sql import DUCKDB_SQL
from tests.compare import diff, duckdb_rows, normalise

JOB_FOR = {name: getattr(jobs, name) for name in DUCKDB_SQL if hasattr(jobs, name)}
JOB_FOR["load_seasons"] = jobs.load_seasons_job

ODD = [
    "typed_match_scan", "quarantine_bad_rows", "missing_token_audit", "role_long_appearances",
    "validate_season_batches", "check_not_null", "check_domain_hand", "check_max_length", "check_unique_keys",
    "check_foreign_keys", "load_seasons", "file_load_report", "season_birth_year_mode", "player_birth_year_mode",
    "events_outside_season", "current_delivery_per_season", "profile_match_details", "describe_categorical_details",
    "correlation_matrix_details",
]
CASES = [(name, "sf0.001") for name in sorted(JOB_FOR)] + [(name, "odd") for name in ODD]


def test_every_statement_has_a_job():
    assert set(DUCKDB_SQL) <= set(JOB_FOR)


@pytest.mark.parametrize("name, folder", CASES)
def test_job_matches_duckdb_statement(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    got = normalise(JOB_FOR[name](spark, path).collect())
    want = normalise(duckdb_rows(DUCKDB_SQL[name], path))
    problems = diff(got, want)
    assert not problems, "\n".join(problems)
