"""Readers for the season-file feed and its delivery manifest."""

from deuce.sources.feed import (
    DATE_COLUMN,
    INTEGER_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    missing_token_audit,
    quarantine_cells,
    read_raw_table,
    read_season_csv,
    read_season_range_csv,
    scan_feed,
    season_glob,
    season_from_file_name,
    season_range,
    typed_rows,
)

__all__ = [
    "DATE_COLUMN",
    "INTEGER_COLUMNS",
    "NUMERIC_COLUMNS",
    "RAW_COLUMNS",
    "missing_token_audit",
    "quarantine_cells",
    "read_raw_table",
    "read_season_csv",
    "read_season_range_csv",
    "scan_feed",
    "season_glob",
    "season_from_file_name",
    "season_range",
    "typed_rows",
]
