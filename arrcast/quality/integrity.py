"""Source data integrity checks: duplicate keys, invalid values, orphan references and missing config."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from arrcast.functions import as_rows, formulas, literal, named
from arrcast.marts.staging import segment_group
from arrcast.operators.reshape import union_with_label, union_by_name
from arrcast.operators.skew import repartition_unless_skewed
from arrcast.quality.rules import (
    Rule,
    accepted_range,
    accepted_values,
    any_violation_condition,
    count_violations,
    find_orphan_keys,
    non_negative,
    not_before,
    not_null,
    probability,
    find_repeated_keys,
    get_applicable_rules,
)
from arrcast.sources.deliveries import Sources
from arrcast.sources.schemas import SETTINGS_KEYS, SOURCE_KEYS
from arrcast.vocabulary import (
    BILLING_FREQUENCIES,
    COMPANY_KEY,
    CUSTOMER_KEY,
    DEAL_TYPES,
    FEATURES,
    PRODUCT_KEY,
    SCENARIOS,
    SEGMENT_GROUPS,
    SEGMENTS,
    STAGES,
    STATUSES,
)

REQUIRED_COLUMNS = (
    "customer_name",
    "created_date",
    "contract_start_date",
    "contract_end_date",
    "billing_frequency",
    "quantity",
    "unit_price",
    "status",
    "stage",
    "amount",
    "opportunity_type",
    "usage_count",
)

# Each rule applies to every staged table that has its column.
VALUE_RULES = (
    *map(not_null, REQUIRED_COLUMNS),
    accepted_values("segment", SEGMENTS),
    accepted_values("billing_frequency", BILLING_FREQUENCIES),
    accepted_values("status", STATUSES),
    accepted_values("stage", STAGES),
    accepted_values("opportunity_type", DEAL_TYPES),
    accepted_values("feature_key", FEATURES),
    accepted_range("crm_health_input", 1, 10),
    accepted_range("discount_pct", 0, 1),
    accepted_range("amount", 0, 999_999_999),
    non_negative("quantity"),
    non_negative("unit_price"),
    not_before("contract_end_date", "contract_start_date"),
)

SETTINGS_VIOLATION_TYPES = ("missing", "repeated", "unknown", "range")

# Nullable settings columns. A null scenario adjustment is treated as no adjustment.
OPTIONAL_SETTINGS = (
    "description",
    "renewal_adjustment",
    "expansion_adjustment",
    "stage_probability_adjustment",
)

SETTINGS_RULES = (
    accepted_values("scenario", SCENARIOS),
    accepted_values("segment", SEGMENTS),
    accepted_values("segment_group", SEGMENT_GROUPS),
    accepted_values("stage", STAGES),
    *map(
        probability,
        (
            "renewal_baseline_p",
            "p_base",
            "p_upside",
            "p_downside",
            "default_crm_if_null",
        ),
    ),
    *map(
        probability,
        (
            "renewal_upside_add",
            "renewal_downside_sub",
            "weight_crm",
            "weight_usage",
            "weight_trend",
        ),
    ),
    Rule(
        "weight_trend",
        "sum",
        "abs(weight_crm + weight_usage + weight_trend - 1) > 1e-6",
    ),
)


def _find_redelivered_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    value_columns = [
        column for column in df.columns if column not in (*key_columns, "loaded_at")
    ]
    hash_expr = f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in value_columns)})"
    return (
        repartition_unless_skewed(
            df.selectExpr(*key_columns, "loaded_at", f"{hash_expr} AS content"),
            key_columns,
        )
        .groupBy(*key_columns)
        .agg(
            *named(
                row_count="count(*)",
                version_count="count(DISTINCT loaded_at)",
                conflicting="min(content) != max(content)",
            )
        )
        .filter("row_count > 1")
        .selectExpr(
            *COMPANY_KEY,
            f"concat_ws('|', {', '.join(f'string({column})' for column in key_columns[1:])}) AS key_text",
            "row_count",
            "version_count",
            "conflicting",
        )
    )


def duplicate_keys(sources: Sources) -> DataFrame:
    """Find duplicate keys in the raw tables and flag those with conflicting values.

    Values are compared by a 64-bit hash to avoid shuffling long strings.
    """
    return union_with_label(
        "table_name",
        {
            table: _find_redelivered_keys(sources[table], key)
            for table, key in SOURCE_KEYS.items()
        },
    )


def count_value_violations(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, unknown and out-of-range values per table, column and company."""
    rules_by_table = {
        name: get_applicable_rules(df, VALUE_RULES)
        for name, df in staged_tables.items()
    }
    counts = {
        name: count_violations(staged_tables[name], rules, COMPANY_KEY)
        for name, rules in rules_by_table.items()
        if rules
    }
    violations_df = union_with_label("table_name", counts).filter("failures > 0")
    return violations_df.select(
        "table_name", "column_name", "rule", *COMPANY_KEY, "failures"
    )


def find_orphan_references(
    customers_df: DataFrame,
    products_df: DataFrame,
    lines_df: DataFrame,
    deals_df: DataFrame,
    usage_df: DataFrame,
) -> DataFrame:
    """Find referenced customer and product IDs that are missing from a company's master data."""

    def find_orphans(
        child_df: DataFrame, parent_df: DataFrame, join_key: list[str]
    ) -> DataFrame:
        return find_orphan_keys(child_df, parent_df, join_key).selectExpr(
            *COMPANY_KEY, f"string({join_key[-1]}) AS missing_id", "row_count"
        )

    return union_with_label(
        "relation",
        {
            "line_customer": find_orphans(lines_df, customers_df, CUSTOMER_KEY),
            "deal_customer": find_orphans(deals_df, customers_df, CUSTOMER_KEY),
            "usage_customer": find_orphans(usage_df, customers_df, CUSTOMER_KEY),
            "line_product": find_orphans(lines_df, products_df, PRODUCT_KEY),
        },
    )


def find_missing_config(
    customers_df: DataFrame, deals_df: DataFrame, sources: Sources
) -> DataFrame:
    """Find keys in the data that have no config row. Each one silently drops or zeroes part of a forecast."""
    segmented_deals_df = deals_df.withColumns(
        formulas(segment_group=segment_group("segment"))
    )
    config_lookups = {
        "segment_config": (customers_df, ["segment"]),
        "health_weights_config": (customers_df, ["segment_group"]),
        "slippage_config": (segmented_deals_df, ["segment_group", "stage"]),
        "stage_probability_config": (deals_df, ["segment", "stage"]),
    }
    missing_by_table = {
        table: find_orphan_keys(df, sources[table], [*COMPANY_KEY, *join_key]).select(
            *COMPANY_KEY,
            *named(
                segment_key=join_key[0],
                stage="stage" if "stage" in join_key else "''",
                affected_rows="row_count",
            ),
        )
        for table, (df, join_key) in config_lookups.items()
    }
    return union_with_label("config_table", missing_by_table)


def settings_violations(sources: Sources) -> DataFrame:
    """Count missing, unknown and out-of-range settings, plus duplicate keys, which would fan out forecast joins."""

    def count_table_violations(df: DataFrame, key_columns: list[str]) -> DataFrame:
        not_null_rules = [
            not_null(column) for column in df.columns if column not in OPTIONAL_SETTINGS
        ]
        duplicate_aggs = named(
            column_name=literal(", ".join(key_columns)),
            rule="'repeated'",
            failures="count(*)",
        )
        value_violations_df = count_violations(
            df, not_null_rules + get_applicable_rules(df, SETTINGS_RULES)
        )
        return union_by_name(
            [
                value_violations_df,
                find_repeated_keys(df, key_columns).agg(*duplicate_aggs),
            ]
        )

    counts = {
        table: count_table_violations(sources[table], key)
        for table, key in SETTINGS_KEYS.items()
    }
    return union_with_label("table_name", counts).filter("failures > 0")


def count_invalid_settings_rows(df: DataFrame, table: str) -> DataFrame:
    """Count a settings table's invalid rows for each of `SETTINGS_VIOLATION_TYPES`. A row counts at most once per type."""
    not_null_rules = [
        not_null(column) for column in df.columns if column not in OPTIONAL_SETTINGS
    ]
    categorical_rules = [
        rule
        for rule in get_applicable_rules(df, SETTINGS_RULES)
        if rule.kind == "unknown"
    ]
    numeric_rules = [
        rule
        for rule in get_applicable_rules(df, SETTINGS_RULES)
        if rule.kind != "unknown"
    ]
    rules_by_type = {
        "missing": not_null_rules,
        "unknown": categorical_rules,
        "range": numeric_rules,
    }
    count_exprs = {
        violation: f"count_if({any_violation_condition(*rules) or 'false'})"
        for violation, rules in rules_by_type.items()
    }
    return (
        df.groupBy(*SETTINGS_KEYS[table])
        .agg(*named(**count_exprs, repeated="if(count(*) > 1, count(*), 0)"))
        .agg(
            *named(
                **{
                    violation: f"coalesce(sum(`{violation}`), 0)"
                    for violation in SETTINGS_VIOLATION_TYPES
                }
            )
        )
        .unpivot([], list(SETTINGS_VIOLATION_TYPES), "rule", "failures")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a load with each column's row, null and exact distinct counts, plus total length for string columns."""
    agg_exprs = {"row_count": "count(*)"}
    output_rows = []
    for i, field in enumerate(df.schema):
        is_string = isinstance(field.dataType, StringType)
        agg_exprs[f"nulls_{i}"] = f"count_if({field.name} IS NULL)"
        agg_exprs[f"values_{i}"] = f"count(DISTINCT {field.name})"
        agg_exprs[f"chars_{i}"] = (
            f"coalesce(sum(length({field.name})), 0)" if is_string else "bigint(NULL)"
        )
        output_rows.append(
            (
                literal(field.name),
                "row_count",
                f"nulls_{i}",
                f"values_{i}",
                f"chars_{i}",
            )
        )
    unpivot_expr = as_rows(
        output_rows,
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "total_chars",
    )
    return df.agg(*named(**agg_exprs)).selectExpr(unpivot_expr)
