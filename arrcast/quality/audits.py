"""Data quality tests for warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import formulas, named
from arrcast.marts.forecast import COMPONENTS
from arrcast.marts.movements import BALANCE_TOLERANCE, TOP_MOVERS
from arrcast.quality.rules import (
    accepted_range,
    accepted_values,
    any_violation_condition,
    count_failures,
    count_violations,
    is_true,
    count_rows_by_key,
    find_orphan_keys,
    non_negative,
    not_null,
    probability,
    get_applicable_rules,
)
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import TableReader
from arrcast.vocabulary import (
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    PRODUCT_FAMILIES,
    SCENARIOS,
    SEGMENT_GROUPS,
    SEGMENT_MONTH_KEY,
    SLOPE_BUCKETS,
)

# Maximum fraction of an MRR change that price and quantity effects may leave unexplained.
MAX_RESIDUAL_SHARE = 0.02

# A dashboard is treated as empty if its waterfall ARR, summed over all months, is below this threshold.
MIN_WATERFALL_ARR = 1_000_000
RECENT_MONTHS = 6


def _any_negative_condition(*columns: str) -> str:
    return any_violation_condition(*map(non_negative, columns))


# Table name -> test name -> SQL condition that matches failing rows.
ROW_TESTS = {
    "scenario_forecast": {"forecast": _any_negative_condition("forecast_mrr_total")},
    "customer_bookings": {
        "bookings": _any_negative_condition("bookings_mrr", "bookings_arr")
    },
    "bookings_vs_revenue": {
        "recognized": _any_negative_condition("bookings_arr", "recognized_arr")
    },
    "arr_price_quantity": {
        "decomposition": _any_negative_condition("qty_total", "mrr"),
        "residual": f"""prior_avg_price IS NOT NULL AND abs(mrr_delta) > {BALANCE_TOLERANCE}
            AND abs(residual) > {MAX_RESIDUAL_SHARE} * (abs(mrr_delta) + 1)""",
    },
    "churn_watchlist": {"watchlist": _any_negative_condition("current_arr")},
    "forecast_coverage": {
        "coverage": _any_negative_condition(
            "new_biz_coverage_ratio",
            "renewal_coverage_ratio",
            "concentration_ratio_top5",
        )
    },
    "reconciliation_checks": {
        "arr_balance": is_true("arr_ok").broken,
        "forecast_balance": is_true("forecast_ok").broken,
    },
    "renewal_forecast": {"p_renew": probability("p_renew").broken},
    "top_arr_movers": {
        "mover_rank": accepted_range("mover_rank", 1, TOP_MOVERS).broken
    },
}

TESTED_TABLES = (*ROW_TESTS, "renewal_features", "line_months")

# Invariants for derived columns, checked in every table that contains them. Invalid source
# values cannot violate these; they are covered by `integrity.VALUE_RULES`.
NOT_NULL_COLUMNS = (
    "mrr",
    "arr_delta",
    "bookings_arr",
    "recognized_arr",
    "current_arr",
    "starting_arr",
    "ending_arr",
    "mrr_pre_renewal",
    "forecast_mrr_total",
    "total_forecast_mrr",
    "actual_mrr",
    "forecast_lower",
    "forecast_upper",
    "confidence_score",
    "p_close",
    "risk_reason",
)
COLUMN_RULES = (
    *map(not_null, NOT_NULL_COLUMNS),
    *map(probability, ("p_close", "p_renew", "health_raw", "survival_rate_logo")),
    *map(non_negative, ("new_arr", "expansion_arr", "contraction_arr", "churn_arr")),
    *map(
        non_negative,
        ("forecast_lower", "confidence_score", "months_to_renewal", "deal_age_months"),
    ),
    accepted_range("health_score", 1, 10),
    accepted_values("scenario", SCENARIOS),
    accepted_values("segment_group", SEGMENT_GROUPS),
    accepted_values("product_family", PRODUCT_FAMILIES),
    accepted_values("slope_bucket", SLOPE_BUCKETS),
    accepted_values(
        "bridge_category", ("NEW", "EXPANSION", "CONTRACTION", "CHURN", "FLAT")
    ),
    accepted_values("top_driver", (*COMPONENTS, "residual")),
    accepted_values("renewed_flag", (0, 1)),
    accepted_values("closed_won_flag", (0, 1)),
)

# Tables with a foreign key to the customer dimension.
CUSTOMER_REFERENCE_TABLES = (
    "customer_bookings",
    "renewal_forecast",
    "top_arr_movers",
    "churn_watchlist",
)


def _count_row_test_failures(name: str, table: TableReader) -> DataFrame:
    return count_failures(table(name), ROW_TESTS[name])


def _count_incomplete_scenarios(
    name: str, test_name: str, table: TableReader
) -> DataFrame:
    counts_df = (
        table(name)
        .groupBy(*SEGMENT_MONTH_KEY)
        .agg(*named(cells="count(*)", scenarios="count(DISTINCT scenario)"))
    )
    return count_failures(
        counts_df,
        {test_name: f"cells != {len(SCENARIOS)} OR scenarios != {len(SCENARIOS)}"},
    )


def _count_label_leakage(table: TableReader) -> DataFrame:
    """Count renewals that are labeled before their outcome month is available in the data."""
    features_df = table("renewal_features").withColumn(
        "last_month", table("line_months").agg(F.max("month")).scalar()
    )
    return count_failures(features_df, {"leakage": "renewal_month >= last_month"})


# All business rule tests. Tests computed in the same pass share an entry, whose function returns `test_name` and `failures`.
RULE_TESTS = {
    **{
        tuple(conditions): partial(_count_row_test_failures, name)
        for name, conditions in ROW_TESTS.items()
    },
    ("forecast_scenarios",): partial(
        _count_incomplete_scenarios, "scenario_forecast", "forecast_scenarios"
    ),
    ("coverage_scenarios",): partial(
        _count_incomplete_scenarios, "forecast_coverage", "coverage_scenarios"
    ),
    ("leakage",): _count_label_leakage,
}


def count_key_violations(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return a single row with the number of keys that contain a null and the number that are duplicated."""
    return (
        count_rows_by_key(
            (
                _find_suspect_monthly_rows(df, key_columns)
                if set(CUSTOMER_MONTH_KEY) <= set(key_columns)
                else df
            ),
            key_columns,
        )
        .agg(
            *named(
                null_keys=f"count_if({any_violation_condition(*map(not_null, key_columns))})",
                repeated_keys="count_if(row_count > 1)",
            )
        )
        .withColumns(formulas(passed="null_keys + repeated_keys = 0"))
    )


def _find_suspect_monthly_rows(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return a superset of a monthly table's rows with null or duplicate keys, or no rows if the table is valid.

    The months of each series are aggregated into a bitmap, so the shuffle carries one row per 64-bit
    word instead of one per month. If the number of set bits equals the row count, there are no duplicate
    keys. Every month has at least 28 days, so each maps to a distinct bit.
    """
    group_columns = [*(column for column in key_columns if column != "month"), "_word"]
    bit_index = "floor(unix_date(month) / 28)"
    bits_df = df.selectExpr(
        *key_columns,
        f"shiftright({bit_index}, 6) AS _word",
        f"shiftleft(1L, int({bit_index})) AS _bit",
    )
    suspect_df = materialize(
        bits_df.groupBy(*group_columns)
        .agg(*named(sound="count(*) <=> bit_count(bit_or(_bit))"))
        .filter(
            f"NOT sound OR {any_violation_condition(*map(not_null, group_columns))}"
        )
    )
    return bits_df.join(
        suspect_df,
        [bits_df[column].eqNullSafe(suspect_df[column]) for column in group_columns],
        "semi",
    )


def build_column_rule_conditions(df: DataFrame) -> dict[str, str]:
    """Build the violation conditions to count while a table is written, keyed by `<column>:<rule>`."""
    return {
        f"{rule.column}:{rule.kind}": rule.broken
        for rule in get_applicable_rules(df, COLUMN_RULES)
    }


def column_tests(table: TableReader, name: str) -> list[DataFrame]:
    """Return all column test results for a stored table, as DataFrames of `column_name`, `rule` and `failures`."""
    df = table(name)
    applicable_rules = get_applicable_rules(df, COLUMN_RULES)
    return (
        [count_violations(df, applicable_rules)] if applicable_rules else []
    ) + orphan_tests(table, name)


def orphan_tests(table: TableReader, name: str) -> list[DataFrame]:
    """Return the referential integrity results of `column_tests`, which need a join and cannot be counted during a write."""
    if name not in CUSTOMER_REFERENCE_TABLES:
        return []
    orphans_df = find_orphan_keys(table(name), table("staged_customers"), CUSTOMER_KEY)
    return [
        orphans_df.agg(
            *named(
                column_name="'customer_id'",
                rule="'orphan'",
                failures="coalesce(sum(row_count), 0)",
            )
        )
    ]


def _get_waterfall_months(table: TableReader) -> DataFrame:
    by_month = table("arr_waterfall").filter("scenario = 'base'").groupBy("month")
    totals_df = by_month.agg(
        *named(opening="sum(starting_arr)", closing="sum(ending_arr)")
    )
    return totals_df.filter("opening > 0 OR closing > 0")


def _run_smoke_test(
    df: DataFrame,
    count_expr: str,
    amount_column: str,
    pass_condition: str,
    **extra_aggs: str,
) -> DataFrame:
    totals_df = df.agg(
        *named(n=count_expr, amount=f"coalesce(sum({amount_column}), 0D)", **extra_aggs)
    )
    return totals_df.selectExpr("n", "amount", f"{pass_condition} AS passed")


def _check_waterfall_min_arr(table: TableReader) -> DataFrame:
    return _run_smoke_test(
        _get_waterfall_months(table),
        "count(*)",
        "closing",
        f"amount >= {MIN_WATERFALL_ARR}",
    )


def _check_waterfall_has_recent_months(table: TableReader) -> DataFrame:
    recent_df = (
        _get_waterfall_months(table)
        .orderBy("month", ascending=False)
        .limit(RECENT_MONTHS)
    )
    return _run_smoke_test(recent_df, "count(*)", "closing", "n > 0")


def _check_forecast_has_actuals(table: TableReader) -> DataFrame:
    forecast_df = table("scenario_forecast").filter("scenario = 'base'")
    return _run_smoke_test(
        forecast_df, "count_if(actual_mrr > 0)", "actual_mrr", "n > 0"
    )


def _check_summary_has_amounts(table: TableReader) -> DataFrame:
    summary_df = table("executive_summary").filter("scenario = 'base'")
    actual_expr = "coalesce(sum(total_actual_mrr), 0D)"
    return _run_smoke_test(
        summary_df,
        "count(*)",
        "total_forecast_mrr",
        "amount != 0 OR actual != 0",
        actual=actual_expr,
    )


# Each check returns a single row with a count `n`, an `amount` and a `passed` flag.
DASHBOARD_CHECKS = {
    "waterfall": _check_waterfall_min_arr,
    "recent_waterfall": _check_waterfall_has_recent_months,
    "forecast": _check_forecast_has_actuals,
    "summary": _check_summary_has_amounts,
}
