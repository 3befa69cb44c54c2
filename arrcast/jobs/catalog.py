"""Expose warehouse tables as SQL views for ad hoc queries."""

from pyspark.sql import DataFrame

from arrcast.jobs import refresh, segment_history
from arrcast.marts.segments import PERIOD_KEYS
from arrcast.sources import files
from arrcast.sources.keyed_table import BOOKKEEPING, keyed_table
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import (
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    DEAL_KEY,
    FEATURE_MONTH_KEY,
    SEGMENT_MONTH_KEY,
)

# Tables stored as versioned change sets, mapped to their merge keys.
KEYED_TABLES = {
    "incremental_actuals": SEGMENT_MONTH_KEY,
    "usage_rollup": FEATURE_MONTH_KEY,
    "live_usage_rollup": FEATURE_MONTH_KEY,
    "live_customer_mrr": CUSTOMER_MONTH_KEY,
    "live_deal_state": DEAL_KEY,
    "live_usage_alerts": CUSTOMER_KEY,
    segment_history.HISTORY_TABLE: PERIOD_KEYS,
    segment_history.ACTUALS_TABLE: SEGMENT_MONTH_KEY,
}

# A refresh merges deliveries into these tables' source rows, but only rewrites the tables along with the marts.
STAGED_TABLES = (
    "staged_customers",
    "staged_products",
    "staged_lines",
    "staged_deals",
    "staged_usage",
)


def read_current_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current state of a table, whether it is fully overwritten or upserted by key."""
    if name in STAGED_TABLES and (
        merged_facts := refresh.facts_ahead_of_marts(warehouse)
    ):
        return merged_facts.read(name)
    stored_df = warehouse.read(name)
    if name not in KEYED_TABLES:
        return stored_df
    return keyed_table(
        warehouse, name, KEYED_TABLES[name], stored_df.drop(*BOOKKEEPING).schema
    ).read()


def register_views(warehouse: Warehouse, mentioned_in: str | None = None) -> list[str]:
    """Register a temp view for every stored table, or only for those named in the SQL statement `mentioned_in`."""
    merged_tables = STAGED_TABLES if warehouse.has(refresh.LEDGER) else ()
    candidates = {
        *files.list_matching_names(warehouse.spark, warehouse.root, "[!_.]*"),
        *merged_tables,
    }
    requested = [
        name
        for name in candidates
        if mentioned_in is None or name in mentioned_in.lower()
    ]
    view_names = sorted(
        name for name in requested if name in merged_tables or warehouse.has(name)
    )
    for name in view_names:
        read_current_table(warehouse, name).createOrReplaceTempView(name)
    return view_names
