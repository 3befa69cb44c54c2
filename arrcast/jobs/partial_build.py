"""Rebuild only the published tables downstream of changed inputs, and only for the affected companies.

Other tables are neither recomputed nor copied. They are read from storage when a stale table depends on them.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from arrcast import graph
from arrcast.jobs import build
from arrcast.sources.companies import CompanySlice, among
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import Warehouse

# The month spine is shared by all companies and few deliveries change it, so it is tracked as a separate input.
SPINE_TABLE = "month_spine"

# The saved models and the model selection. Training and scoring may leave behind features built from other sources.
MODELS_INPUT = "models"

_FORECAST_DEPENDENTS = (
    *(
        "scenario_forecast",
        "rules_forecast",
        "arr_waterfall",
        "reconciliation_checks",
        "forecast_errors",
    ),
    *(
        "forecast_intervals",
        "forecast_confidence",
        "forecast_coverage",
        "forecast_drivers",
        "executive_summary",
    ),
)
_NEW_BUSINESS_DEPENDENTS = (
    "new_business_forecast",
    "applied_probabilities",
    *_FORECAST_DEPENDENTS,
)
_DEAL_VALUE_DEPENDENTS = (
    "deal_weighted_value",
    "deal_probabilities",
    *_NEW_BUSINESS_DEPENDENTS,
)
_OUTLOOK_DEPENDENTS = (
    "expansion_forecast",
    "renewal_forecast",
    "churn_watchlist",
    "applied_probabilities",
    *_FORECAST_DEPENDENTS,
)
_ACCOUNT_DEPENDENTS = ("top_arr_movers", "renewal_features", *_OUTLOOK_DEPENDENTS)
_HEALTH_DEPENDENTS = ("customer_health", *_ACCOUNT_DEPENDENTS)
_REVENUE_DEPENDENTS = (
    "customer_bookings",
    "revenue_actuals",
    "bookings_vs_revenue",
    "cohort_survival",
    "arr_bridge",
)

# The published tables downstream of each input.
DEPENDENTS = {
    "customers": ("staged_customers", *_REVENUE_DEPENDENTS, *_HEALTH_DEPENDENTS),
    "products": ("staged_products", "arr_price_quantity"),
    "subscription_line_items": (
        "staged_lines",
        "line_months",
        "arr_price_quantity",
        *_REVENUE_DEPENDENTS,
        *_ACCOUNT_DEPENDENTS,
    ),
    "opportunity_snapshots": (
        "staged_deals",
        "deal_slippage",
        "deal_features",
        *_DEAL_VALUE_DEPENDENTS,
    ),
    "usage_monthly": ("staged_usage", *_HEALTH_DEPENDENTS),
    "segment_config": _OUTLOOK_DEPENDENTS,
    "stage_probability_config": _DEAL_VALUE_DEPENDENTS,
    "slippage_config": ("deal_slippage", *_NEW_BUSINESS_DEPENDENTS),
    "health_weights_config": _HEALTH_DEPENDENTS,
    "scenario_config": ("expansion_forecast", *_DEAL_VALUE_DEPENDENTS),
    SPINE_TABLE: (
        SPINE_TABLE,
        "bookings_vs_revenue",
        "churn_watchlist",
        *_FORECAST_DEPENDENTS,
    ),
    MODELS_INPUT: (
        "renewal_features",
        "deal_features",
        "renewal_forecast",
        "churn_watchlist",
        *_DEAL_VALUE_DEPENDENTS,
    ),
}


class PartialBuild:
    """Rebuilds the `stale` tables of an existing warehouse within `part`, the slice for the affected companies.

    `sources` holds the settings and, for each changed source, all rows for the affected companies only. `line_bounds`
    covers all companies, because the latest month with revenue across them determines which renewals are labelled.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        change: build.Difference,
        line_bounds: DataFrame,
    ):
        self._companies = companies = change.companies
        self.stale = [
            name
            for name in build.PUBLISHED_TABLES
            if any(name in DEPENDENTS[table] for table in change.tables)
        ]
        self.part = (
            warehouse
            if companies is None
            else CompanySlice(warehouse.spark, warehouse.root, companies)
        )
        fresh_tables = (
            name for name in build.PUBLISHED_TABLES if name not in self.stale
        )
        overrides = {
            name: partial(
                warehouse.read if name == SPINE_TABLE else self.part.read, name
            )
            for name in fresh_tables
        }
        self._marts = graph.MartsOver(
            overrides | {"line_bounds": lambda: line_bounds}, sources, None
        )

    def write_facts(self) -> None:
        """Overwrite the stale tables that can be built before predictions exist, such as the features to be scored."""
        self._store(
            self._marts, (name for name in self.stale if hasattr(graph.Facts, name))
        )

    def write(self, predictions: DataFrame | None) -> None:
        """Overwrite all remaining stale tables."""
        if predictions is not None and self._companies is not None:
            predictions = predictions.filter(among(self._companies))
        self._store(self._marts.with_predictions(predictions), self.stale)

    def _store(self, marts: graph.Marts, table_names: Iterable[str]) -> None:
        marts.share(*set(build.SHARED_TABLES) - set(build.PUBLISHED_TABLES)).store(
            published=table_names, warehouse=self.part
        )
