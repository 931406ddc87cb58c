"""Reshaping operators: role unpivot, rule-based renames and type splits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unpivot_roles(
    df: DataFrame,
    roles: Mapping[str, Mapping[str, str]],
    keep: Sequence[str] = (),
    role_column: str | None = "role",
) -> DataFrame:
    """Turn per-role column families into one row per role.

    ``roles`` maps a role tag to ``{output name: input column}``; every role
    must list the same output names.  ``keep`` columns are repeated on each
    row, and the tag goes to ``role_column`` unless it is None.  The rows are
    produced by a generator in the same stage as the scan, so the input is
    read once and nothing is shuffled.  Rows stay where they are: an input
    stored in buckets of a ``keep`` column still counts as such.
    """
    names = None
    structs = []
    for tag, mapping in roles.items():
        if names is None:
            names = list(mapping)
        elif list(mapping) != names:
            raise ValueError("every role must map the same output columns in the same order")
        fields = [F.lit(tag).alias(role_column)] if role_column is not None else []
        fields += [F.col(mapping[n]).alias(n) for n in names]
        structs.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*structs)))


def rename_columns(df: DataFrame, rule: Callable[[str], str] | Mapping[str, str]) -> DataFrame:
    """Rename every column through a function or a mapping (unmapped names stay)."""
    if callable(rule):
        mapping = {c: rule(c) for c in df.columns}
    else:
        mapping = {c: rule.get(c, c) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def is_numeric_field(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of numeric type, in schema order."""
    return [f.name for f in df.schema.fields if is_numeric_field(f)]


def categorical_columns(df: DataFrame) -> list[str]:
    """Columns of any other type (text, dates, booleans), in schema order."""
    return [f.name for f in df.schema.fields if not is_numeric_field(f)]
