"""Schema-agnostic DataFrame operators: reshaping, deduplication, rules,
surrogate keys, profiling, regression, distributions and version runs."""

from deuce.operators.constraints import (
    Column,
    ForeignKey,
    TableSpec,
    check_domain,
    check_foreign_key,
    check_max_length,
    check_not_null,
    check_row_rules,
    check_unique_key,
    validate_batch,
)
from deuce.operators.dedup import latest_per_key, mode_per_group
from deuce.operators.distribution import auto_bins, gaussian_kde, histogram, long_values
from deuce.operators.keys import assign_consecutive_ids
from deuce.operators.reshape import (
    categorical_columns,
    numeric_columns,
    rename_columns,
    unpivot_roles,
)
from deuce.operators.versions import attribute_runs

__all__ = [
    "Column",
    "ForeignKey",
    "TableSpec",
    "assign_consecutive_ids",
    "attribute_runs",
    "auto_bins",
    "categorical_columns",
    "check_domain",
    "check_foreign_key",
    "check_max_length",
    "check_not_null",
    "check_row_rules",
    "check_unique_key",
    "gaussian_kde",
    "histogram",
    "latest_per_key",
    "long_values",
    "mode_per_group",
    "numeric_columns",
    "rename_columns",
    "unpivot_roles",
    "validate_batch",
]
