"""Column expressions: missing-value tokens, strict text parsing and derived values."""

from deuce.functions.missing import MISSING_TOKENS, missing_token, null_if_missing
from deuce.functions.parsing import (
    birth_year_from_age,
    fit_length,
    is_decimal_text,
    is_integer_text,
    parse_compact_date,
    parse_decimal,
    parse_integer,
    round_to_int,
)

__all__ = [
    "MISSING_TOKENS",
    "missing_token",
    "null_if_missing",
    "birth_year_from_age",
    "fit_length",
    "is_decimal_text",
    "is_integer_text",
    "parse_compact_date",
    "parse_decimal",
    "parse_integer",
    "round_to_int",
]
