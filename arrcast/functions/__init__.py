"""Helpers for building Spark SQL expressions.

Business formulas are written as SQL strings so that they read like an analyst's definitions.
These helpers take and return SQL strings; `named` and `formulas` convert them to columns.
"""

from arrcast.functions.expressions import (
    any_of,
    array_of,
    as_rows,
    formulas,
    is_in,
    literal,
    lookup,
    named,
    over,
)
from arrcast.functions.months import (
    month_number,
    month_of,
    month_start,
    months_apart,
    utc_month,
)
from arrcast.functions.numbers import NOISE, clamp, finite, ratio_or_zero, rounded, snap

__all__ = [
    "NOISE",
    "any_of",
    "array_of",
    "as_rows",
    "clamp",
    "finite",
    "formulas",
    "is_in",
    "literal",
    "lookup",
    "month_number",
    "month_of",
    "month_start",
    "months_apart",
    "named",
    "over",
    "ratio_or_zero",
    "rounded",
    "snap",
    "utc_month",
]
