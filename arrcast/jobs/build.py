"""Build the warehouse: staging tables, facts, forecast marts and feature tables."""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from arrcast import graph
from arrcast.functions import named
from arrcast.jobs.load import typed_sources
from arrcast.jobs.modelling import load_published_predictions
from arrcast.operators.reshape import (
    create_constants_df,
    symmetric_difference,
    union_with_label,
    union_by_name,
)
from arrcast.session import run_concurrently
from arrcast.sources import files
from arrcast.sources.deliveries import Sources
from arrcast.sources.received import Excerpt
from arrcast.sources.schemas import SCHEMAS, SETTINGS_KEYS
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import (
    FORECAST_KEY,
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    DEAL_KEY,
    FEATURE_MONTH_KEY,
    LINE_ITEM_KEY,
    PRODUCT_KEY,
    RENEWAL_KEY,
    SEGMENT_MONTH_KEY,
    SNAPSHOT_KEY,
)

# Published tables and their primary keys, roughly in dependency order.
TABLE_KEYS = {
    "staged_usage": FEATURE_MONTH_KEY,
    "staged_lines": LINE_ITEM_KEY,
    "staged_deals": SNAPSHOT_KEY,
    "staged_customers": CUSTOMER_KEY,
    "staged_products": PRODUCT_KEY,
    "month_spine": ["month"],
    "line_months": [*LINE_ITEM_KEY, "month"],
    "customer_bookings": CUSTOMER_MONTH_KEY,
    "arr_price_quantity": [*CUSTOMER_MONTH_KEY, "product_family"],
    "deal_slippage": SNAPSHOT_KEY,
    "deal_weighted_value": [*SNAPSHOT_KEY, "scenario"],
    "deal_features": [*DEAL_KEY, "snapshot_month"],
    "new_business_forecast": [*DEAL_KEY, "scenario"],
    "revenue_actuals": SEGMENT_MONTH_KEY,
    "bookings_vs_revenue": SEGMENT_MONTH_KEY,
    "cohort_survival": ["company_id", "cohort_month", "segment", "tenure_month"],
    "arr_bridge": [*CUSTOMER_MONTH_KEY, "scenario"],
    "customer_health": CUSTOMER_MONTH_KEY,
    "top_arr_movers": [*SEGMENT_MONTH_KEY, "mover_rank"],
    "renewal_features": RENEWAL_KEY,
    "renewal_forecast": [*CUSTOMER_KEY, "scenario"],
    "expansion_forecast": [*CUSTOMER_MONTH_KEY, "scenario"],
    "churn_watchlist": CUSTOMER_MONTH_KEY,
    "scenario_forecast": FORECAST_KEY,
    "arr_waterfall": FORECAST_KEY,
    "reconciliation_checks": FORECAST_KEY,
    "forecast_errors": FORECAST_KEY,
    "forecast_intervals": FORECAST_KEY,
    "forecast_confidence": FORECAST_KEY,
    "forecast_coverage": FORECAST_KEY,
    "forecast_drivers": FORECAST_KEY,
    "executive_summary": ["company_id", "month", "scenario"],
}

# Also published: the rules-only forecast and the source of each applied probability.
PROVENANCE_TABLES = ("rules_forecast", "applied_probabilities", "deal_probabilities")
PUBLISHED_TABLES = (*TABLE_KEYS, *PROVENANCE_TABLES)

# A marker file records the build state, so downstream jobs know whether they can build on the published tables.
STATE_FILE = "_BUILD_STATE"
STATE_BUILT = "built"
STATE_UNFINISHED = ""

SHARED_TABLES = (
    *graph.MOVER_INPUTS,
    *graph.CONFIDENCE_INPUTS,
    *graph.COVERAGE_INPUTS,
    *graph.WATCHLIST_INPUTS,
    *graph.FEATURE_INPUTS,
)


class Difference(NamedTuple):
    """The changed input `tables` and the affected `companies` (None means all companies)."""

    tables: list[str]
    companies: list[str] | None

    @classmethod
    def of(cls, pairs: Collection[tuple[str, str | None]]) -> "Difference":
        """Create a Difference from (table, company) pairs, where a company of None means all companies."""
        tables, companies = ({pair[i] for pair in pairs} for i in range(2))
        return cls(sorted(tables), None if None in companies else sorted(companies))


def publish(marts: graph.Marts, warehouse: Warehouse) -> graph.Marts:
    """Write the marts' unsaved tables and a snapshot of their settings, then set the state to `STATE_BUILT`."""
    write_build_state(warehouse, STATE_UNFINISHED)
    tasks = [
        partial(
            marts.store, *SHARED_TABLES, published=PUBLISHED_TABLES, warehouse=warehouse
        ),
        partial(store_settings, marts.sources, warehouse),
    ]
    run_concurrently(warehouse.spark, tasks)
    write_build_state(warehouse, STATE_BUILT)
    return marts


def read_build_state(warehouse: Warehouse) -> str:
    """Return the state recorded by the last publishing job, or `STATE_UNFINISHED` if it was interrupted or none ran."""
    path = warehouse.path(STATE_FILE)
    return (
        files.read_text(warehouse.spark, path)
        if files.exists(warehouse.spark, path)
        else STATE_UNFINISHED
    )


def write_build_state(warehouse: Warehouse, state: str) -> None:
    files.write_text(warehouse.spark, warehouse.path(STATE_FILE), state)


def store_settings(settings: Sources, warehouse: Warehouse) -> None:
    """Write a snapshot of the five settings tables to the `settings` directory."""
    settings_store = Warehouse(warehouse.spark, warehouse.path("settings"))
    run_concurrently(
        warehouse.spark,
        [
            partial(settings_store.replace, table, settings[table])
            for table in SETTINGS_KEYS
        ],
    )


def load_stored_settings(warehouse: Warehouse) -> Sources:
    """Load the settings that the published tables were built with."""
    tables = {
        table: warehouse.read_optional(f"settings/{table}", SCHEMAS[table])
        for table in SETTINGS_KEYS
    }
    return Excerpt(warehouse.spark, warehouse.root, tables=tables)


def diff_settings(old: Sources, new: Sources) -> Difference:
    """Find the tables and companies with inserted, updated or deleted settings. Scenarios apply to all companies."""
    changed_df = union_with_label(
        "table_name",
        {
            table: symmetric_difference(old[table], new[table])
            for table in SETTINGS_KEYS
        },
    )
    # Safe to collect: at most one row per settings table and company.
    return Difference.of(
        changed_df.select("table_name", "company_id").distinct().collect()
    )


def build_warehouse(
    sources: Sources, warehouse: Warehouse, rules_only: bool = False
) -> graph.Marts:
    """Rebuild all tables. The forecast uses stored predictions if available and falls back to the rules."""
    predictions = None if rules_only else load_active_predictions(warehouse)
    return publish(
        graph.Marts(typed_sources(sources, warehouse), predictions), warehouse
    )


def load_active_predictions(warehouse: Warehouse) -> DataFrame | None:
    """Load the preferred models' predictions, or return None if no model has been trained."""
    return (
        load_published_predictions(warehouse) if warehouse.has("predictions") else None
    )


def compute_table_sizes(marts: graph.Marts) -> DataFrame:
    """Count the rows and companies in each published table, including empty tables."""
    company_ids_by_table = {
        name: marts.read(name).selectExpr(
            "company_id" if "company_id" in key else "string(NULL) AS company_id"
        )
        for name, key in TABLE_KEYS.items()
    }
    counts_df = (
        union_with_label("table_name", company_ids_by_table)
        .groupBy("table_name", "company_id")
        .count()
    )
    return (
        union_by_name(
            [
                counts_df,
                create_constants_df(marts.sources.spark, "table_name", TABLE_KEYS),
            ]
        )
        .groupBy("table_name")
        .agg(
            *named(
                row_count="coalesce(sum(count), 0)", company_count="count(company_id)"
            )
        )
    )
