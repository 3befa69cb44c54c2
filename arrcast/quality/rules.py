"""Generic data quality rules. Nulls pass every rule except `not_null`, so each violation is reported once."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from arrcast.functions import as_rows, is_in, literal, named


class Rule(NamedTuple):
    """A validation rule for a column. `broken` is the SQL condition that matches invalid rows."""

    column: str
    kind: str
    broken: str


def not_null(column: str) -> Rule:
    return Rule(column, "missing", f"{column} IS NULL")


def accepted_values(column: str, values: Iterable) -> Rule:
    return Rule(column, "unknown", f"NOT {is_in(column, values)}")


def accepted_range(column: str, min_value: float, max_value: float) -> Rule:
    return Rule(
        column,
        "range",
        f"{column} NOT BETWEEN {literal(min_value)} AND {literal(max_value)}",
    )


def non_negative(column: str) -> Rule:
    return Rule(column, "range", f"{column} < 0")


def probability(column: str) -> Rule:
    return accepted_range(column, 0, 1)


def not_before(column: str, start_column: str) -> Rule:
    return Rule(column, "range", f"{column} < {start_column}")


def is_true(column: str) -> Rule:
    return Rule(column, "false", f"NOT {column}")


def get_applicable_rules(df: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules whose column exists in the DataFrame."""
    return [rule for rule in rules if rule.column in df.columns]


def any_violation_condition(*rules: Rule) -> str:
    """Build a SQL condition that matches rows violating at least one rule."""
    return " OR ".join(f"({rule.broken})" for rule in rules)


def get_violating_rows(df: DataFrame, *rules: Rule) -> DataFrame:
    """Return the rows that violate any rule, for debugging a failure."""
    return df.filter(any_violation_condition(*rules))


def count_violations(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count `failures` per `column_name` and `rule` in a single pass."""
    counts_df = df.groupBy(*group_by).agg(
        *named(
            **{f"rule_{i}": f"count_if({rule.broken})" for i, rule in enumerate(rules)}
        )
    )
    output_rows = [
        (literal(rule.column), literal(rule.kind), f"rule_{i}")
        for i, rule in enumerate(rules)
    ]
    return counts_df.selectExpr(
        *group_by, as_rows(output_rows, "column_name", "rule", "failures")
    )


def count_failures(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each failure condition in a single pass, returning `test_name` and `failures`."""
    counts_df = df.agg(
        *named(
            **{name: f"count_if({condition})" for name, condition in conditions.items()}
        )
    )
    return counts_df.unpivot([], list(conditions), "test_name", "failures")


def count_rows_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each distinct key with its `row_count`."""
    return df.groupBy(*key_columns).agg(*named(row_count="count(*)"))


def find_repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return count_rows_by_key(df, key_columns).filter("row_count > 1")


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Return keys in `child_df` with no match in `parent_df`, with their `row_count`. Keys containing nulls are ignored."""
    return count_rows_by_key(child_df.dropna(subset=list(join_key)), join_key).join(
        parent_df, list(join_key), "anti"
    )
