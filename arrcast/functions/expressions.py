"""Helpers for building columns, literals and window clauses with SQL strings."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrcast.vocabulary import COMPANY_KEY, ENTITY_ID_COLUMNS


def named(**exprs: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` and `agg`."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def formulas(**exprs: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for `withColumns`."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def literal(value: str | int | float | date) -> str:
    """Format a Python value as a SQL literal. Floats get a D suffix so Spark does not parse them as decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def array_of(values: Iterable) -> str:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed_values: Iterable) -> str:
    """Build an IN predicate over literals. It evaluates to null when `value` is null."""
    return f"({value} IN ({', '.join(map(literal, allowed_values))}))"


def any_of(conditions: Sequence[str]) -> str:
    """Combine conditions with OR, as a balanced tree so that long lists do not produce deeply nested expressions."""
    mid = len(conditions) // 2
    return (
        f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
        if mid
        else conditions[0]
    )


def lookup(value: str, cases: Mapping[str, str]) -> str:
    """Build a CASE expression that maps each label to its SQL expression. Unmatched values yield null."""
    branches = " ".join(
        f"WHEN {literal(label)} THEN {expr}" for label, expr in cases.items()
    )
    return f"CASE {value} {branches} END"


def as_rows(rows: Sequence[Sequence[str]], *column_names: str) -> str:
    """Build a `stack` expression that unpivots one row into several, given one expression per output row and column."""
    stack_args = ", ".join(expr for row in rows for expr in row)
    return f"stack({len(rows)}, {stack_args}) AS ({', '.join(column_names)})"


def order_keys_by_selectivity(keys: Sequence[str]) -> list[str]:
    """Order keys to minimize sort cost: customer or deal ID first, then company, then the rest.

    Spark falls back to full row comparison when the first key ties. A consistent key order also
    lets later steps reuse the existing sort order.
    """
    if not set(keys) & set(ENTITY_ID_COLUMNS):
        return list(keys)
    return sorted(
        keys, key=lambda key: (key not in ENTITY_ID_COLUMNS, key not in COMPANY_KEY)
    )


def over(partition_keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an OVER clause. `frame` is the window frame that follows ROWS, such as '2 PRECEDING'."""
    clause = f"PARTITION BY {', '.join(order_keys_by_selectivity(partition_keys))}"
    if order_by:
        clause += f" ORDER BY {order_by}"
    if frame:
        clause += f" ROWS {frame}"
    return f"OVER ({clause})"
