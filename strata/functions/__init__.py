"""Column expressions and aggregate measures."""

from strata.functions.expressions import (
    as_code,
    as_double,
    as_long,
    decimal_comma,
    default,
    delta,
    differs,
    label_like,
    percent,
    ratio,
    reached,
    round_to,
    safe_double,
    safe_int,
)
from strata.functions.measures import (
    category_counts,
    count_where,
    distinct_count,
    flag_share,
    mean,
    row_count,
    total,
)

__all__ = [
    "as_code", "as_double", "as_long", "decimal_comma", "default", "delta", "differs",
    "label_like", "percent", "ratio", "reached", "round_to", "safe_double", "safe_int",
    "category_counts", "count_where", "distinct_count", "flag_share", "mean", "row_count", "total",
]
