"""Deduplicate and standardise raw data.

Raw loads contain duplicates and corrections, in any order. Staging keeps the latest version of each
key and normalises spellings. Keys with invalid values are never dropped: `arrcast.quality` reports
them. Key columns are listed with the most selective first, which makes the sort cheaper.
"""

from pyspark.sql import DataFrame

from arrcast.functions import finite, formulas, is_in, month_of
from arrcast.operators.ranking import first_per_key
from arrcast.vocabulary import (
    ENTERPRISE_LARGE_SEGMENTS,
    CUSTOMER_KEY,
    FEATURE_MONTH_KEY,
    LINE_ITEM_KEY,
    PRODUCT_KEY,
    PRODUCT_FAMILIES,
    SNAPSHOT_KEY,
)

NEWEST_FIRST = "loaded_at DESC"


def segment_group(segment: str) -> str:
    """Return SQL mapping a segment to the group that settings are keyed by. Unknown and null segments map to `mid_smb`."""
    return f"if({is_in(segment, ENTERPRISE_LARGE_SEGMENTS)}, 'enterprise_large', 'mid_smb')"


def stage_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from the latest record for each customer."""
    return first_per_key(
        customers, ["customer_id", "company_id"], NEWEST_FIRST
    ).selectExpr(
        *CUSTOMER_KEY,
        "customer_name",
        "lower(segment) AS segment",
        f"{segment_group('lower(segment)')} AS segment_group",
        "region",
        "industry",
        "crm_health_input",
        "created_date",
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Build the product dimension. Values outside the four standard families default to family `d`."""
    family = "trim(lower(product_family))"
    return first_per_key(products, PRODUCT_KEY, NEWEST_FIRST).selectExpr(
        *PRODUCT_KEY,
        f"if({is_in(family, PRODUCT_FAMILIES)}, {family}, 'd') AS product_family",
        "is_recurring",
        "default_term_months",
    )


def stage_lines(lines: DataFrame) -> DataFrame:
    """Return the latest version of each contract line with its start and end months. Missing discounts default to zero."""
    key_columns = ["customer_id", "contract_id", "product_id", "company_id"]
    return standardise_lines(first_per_key(lines, key_columns, NEWEST_FIRST))


def standardise_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Standardise contract lines like `stage_lines` without deduplicating, keeping `passthrough_columns`."""
    return lines.selectExpr(
        *LINE_ITEM_KEY,
        "contract_start_date",
        "contract_end_date",
        "lower(billing_frequency) AS billing_frequency",
        "quantity",
        f"{finite('unit_price')} AS unit_price",
        f"coalesce({finite('discount_pct')}, 0D) AS discount_pct",
        "lower(status) AS status",
        f"{month_of('contract_start_date')} AS start_month",
        f"{month_of('contract_end_date')} AS end_month",
        *passthrough_columns,
    )


def stage_deals(snapshots: DataFrame) -> DataFrame:
    """Return the latest version of each deal snapshot, with stage names normalised across companies."""
    return standardise_deals(
        first_per_key(
            snapshots, ["snapshot_date", "opportunity_id", "company_id"], NEWEST_FIRST
        )
    )


def standardise_deals(snapshots: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Standardise deal snapshots like `stage_deals` without deduplicating, keeping `passthrough_columns`."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY,
        "customer_id",
        "lower(segment) AS segment",
        "replace(lower(stage), '_', ' ') AS stage",
        f"{finite('amount')} AS amount",
        "expected_close_date",
        "lower(opportunity_type) AS opportunity_type",
        f"{month_of('snapshot_date')} AS snapshot_month",
        f"{month_of('expected_close_date')} AS expected_close_month",
        *passthrough_columns,
    )


def stage_usage(usage: DataFrame) -> DataFrame:
    """Return the latest usage record per customer, month and feature.

    A correction may use a different feature spelling or day of the month, so keys are standardised
    before deduplication. Ties within an export are broken by raw month, then raw feature key, both descending.
    """
    raw_usage = usage.withColumnsRenamed(
        {"month": "raw_month", "feature_key": "raw_feature"}
    )
    standardised = raw_usage.withColumns(
        formulas(month=month_of("raw_month"), feature_key="lower(raw_feature)")
    )
    deduplicated = first_per_key(
        standardised,
        ["customer_id", "month", "company_id", "feature_key"],
        f"{NEWEST_FIRST}, raw_month DESC, raw_feature DESC",
    )
    return deduplicated.selectExpr(
        *FEATURE_MONTH_KEY,
        f"{finite('usage_count')} AS usage_count",
        "active_users",
        f"try_divide({finite('usage_count')}, active_users) AS usage_per_user",
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    """Return the latest billing totals per customer and month. Null and non-finite amounts default to zero."""
    return first_per_key(
        payments, ["customer_id", "month", "company_id"], NEWEST_FIRST
    ).selectExpr(
        *CUSTOMER_KEY,
        f"{month_of('month')} AS month",
        f"coalesce({finite('amount_invoiced')}, 0D) AS invoiced",
        f"coalesce({finite('amount_collected')}, 0D) AS collected",
    )
