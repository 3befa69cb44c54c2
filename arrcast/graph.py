"""Dependency graph of the tables in the revenue model."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from contextvars import ContextVar
from functools import partial, wraps
from typing import Self

from pyspark.sql import DataFrame

from arrcast.functions.expressions import order_keys_by_selectivity
from arrcast.marts import (
    calendar,
    deals,
    forecast,
    health,
    movements,
    reliability,
    replay,
    retention,
    revenue,
    risk,
    staging,
    summary,
)
from arrcast.marts.predictions import applied_probabilities, forecast_sources
from arrcast.models import features
from arrcast.operators import skew
from arrcast.quality.audits import build_column_rule_conditions
from arrcast.session import run_concurrently
from arrcast.sources.deliveries import Sources
from arrcast.sources.layouts import Layout
from arrcast.sources.scratch import NamedMaterializer
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import (
    COMPANY_KEY,
    CUSTOMER_KEY,
    DEAL_KEY,
    SCENARIOS,
    SEGMENT_MONTH_KEY,
    SNAPSHOT_KEY,
)

# Intermediate tables with multiple downstream consumers. Materializing them with `Marts.store` computes
# each one once, and gives the planner accurate size estimates for the small per-company tables.
HEALTH_INPUTS = ("customer_usage", "usage_p90")
ACCOUNT_INPUTS = (*HEALTH_INPUTS, "customer_profiles", "account_months")
MOVER_INPUTS = (*ACCOUNT_INPUTS, "largest_changes")
RENEWAL_INPUTS = (*ACCOUNT_INPUTS, "line_bounds")
WATCHLIST_INPUTS = (*RENEWAL_INPUTS, "month_spine", "renewal_outlook")
FORECAST_INPUTS = (
    *RENEWAL_INPUTS,
    "segment_months",
    "revenue_actuals",
    "new_business_outlook",
)
FORECAST_TABLES = (*FORECAST_INPUTS, "scenario_forecast")
WATERFALL_INPUTS = (*FORECAST_TABLES, "actual_waterfall")
COVERAGE_INPUTS = (*WATERFALL_INPUTS, "arr_up_for_renewal", "revenue_concentration")
CONFIDENCE_INPUTS = (
    *FORECAST_TABLES,
    "scored_revenue",
    "revenue_by_trend",
    "renewal_outlook",
)
TENANT_SET_INPUTS = (*HEALTH_INPUTS, "customer_mrr")
FEATURE_INPUTS = (*TENANT_SET_INPUTS, "customer_profiles", "line_bounds")

# Large published tables are laid out by access pattern: bucketed by customer or deal, partitioned by month, or for point lookups.
LAYOUTS = {
    "staged_usage": Layout(bucket_by=order_keys_by_selectivity(CUSTOMER_KEY)),
    "staged_lines": Layout(bucket_by=order_keys_by_selectivity(CUSTOMER_KEY)),
    "staged_deals": Layout(bucket_by=order_keys_by_selectivity(DEAL_KEY)),
    "staged_customers": Layout(lookup_by="customer_id"),
    "churn_watchlist": Layout(partition_by="month"),
    "customer_health": Layout(partition_by="month"),
}

# Source file bytes per staging task. The same task also runs the downstream aggregations and window functions.
BYTES_PER_TASK = {
    "staged_usage": 2 * 2**20,
    "staged_lines": revenue.LINE_BYTES_PER_TASK,
    "staged_deals": 2 * 2**20,
}

# Dependencies recorded so far for the table currently being defined in this thread.
_accessed_tables: ContextVar[set[str]] = ContextVar("read_so_far")


def table(define: Callable[..., DataFrame]) -> property:
    """Turn a method into a table property that is resolved on first access, and materialized then if requested."""
    return property(lambda self: self._resolve(define), doc=define.__doc__)


class Facts:
    """Tables derived only from the sources. Each is a lazy DataFrame unless it has been materialized."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self._tables: dict[str, Future[DataFrame]] = {}
        self._writers: dict[str, Callable[[DataFrame], DataFrame]] = {}
        self._inputs: dict[str, set[str]] = {}
        self._scratch = NamedMaterializer(sources.spark)
        self._layouts = dict(LAYOUTS)

    def read(self, name: str) -> DataFrame:
        """Return a table by name."""
        return getattr(self, name)

    def finish(self, name: str) -> DataFrame:
        """Return a table as the final result and delete scratch tables it does not read, invalidating earlier results."""
        df = self.read(name)
        for removed_name in self._scratch.keep_only(self._stored_under(name)):
            del self._writers[removed_name]
        self._write_with({})
        return df

    def share(self, *names: str) -> Self:
        """Mark tables for materialization to scratch space on first use, so that consumers do not recompute them."""
        self._write_with(self._scratch_writers(names))
        return self

    def store(
        self,
        *shared: str,
        published: Iterable[str] = (),
        warehouse: Warehouse | None = None
    ) -> Self:
        """Eagerly materialize `shared` tables to scratch space and `published` tables to the warehouse.

        Tables are written concurrently, each as soon as its inputs are ready, and tables defined
        afterwards read the materialized data. An already materialized table keeps its location.
        """
        writers = self._scratch_writers(shared)
        writers |= {name: partial(self._publish, warehouse, name) for name in published}
        self._write_with(writers)
        run_concurrently(
            self.sources.spark, [partial(self.read, name) for name in writers]
        )
        return self

    def _scratch_writers(
        self, names: Iterable[str]
    ) -> dict[str, Callable[[DataFrame], DataFrame]]:
        return {name: partial(self._scratch.store, name) for name in names}

    def _stored_under(self, name: str) -> set[str]:
        """Return the materialized tables that are scanned when this table is read."""
        return (
            {name}
            if name in self._writers
            else set().union(*map(self._stored_under, self._inputs[name]))
        )

    def _write_with(self, writers: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Register writers and invalidate lazy tables, so that their plans are rebuilt on the materialized data."""
        self._tables = {
            name: future
            for name, future in self._tables.items()
            if name in self._writers
        }
        self._writers = writers | self._writers

    def _resolve(self, define: Callable[..., DataFrame]) -> DataFrame:
        """Build and memoize a table. The first caller builds it; other callers wait for the same result or exception."""
        name, new_future = define.__name__, Future()
        _accessed_tables.get(set()).add(name)
        future = self._tables.setdefault(name, new_future)
        if future is new_future:
            token = _accessed_tables.set(self._inputs.setdefault(name, set()))
            try:
                df = define(self)
                new_future.set_result(
                    self._writers[name](df) if name in self._writers else df
                )
            except BaseException as error:
                new_future.set_exception(error)
            _accessed_tables.reset(token)
        return future.result()

    def _publish(self, warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
        return warehouse.replace(
            name,
            df,
            self._layouts.get(name, Layout()),
            build_column_rule_conditions(df),
        )

    def _bucketed_for(self, staged_name: str, source_name: str) -> DataFrame:
        """Repartition a source to match its staged table's buckets.

        If the source has a hot key, skip both repartitioning and bucketing; see `skew.repartition_unless_skewed`.
        """
        df = self.sources[source_name]
        bucket_keys = LAYOUTS[staged_name].bucket_by
        num_tasks = skew.estimate_task_count(df, BYTES_PER_TASK[staged_name])
        if skew.has_hot_key(df, bucket_keys):
            self._layouts[staged_name] = Layout()
            skew.limit_scan_partition_size(df, num_tasks)
            return df
        self._layouts[staged_name] = self._layouts[staged_name]._replace(
            buckets=num_tasks
        )
        return skew.repartition_by_keys(df, bucket_keys, num_tasks)

    @table
    def staged_customers(self):
        return staging.stage_customers(self.sources["customers"])

    @table
    def customer_profiles(self):
        """Customer columns used in calculations. Names are excluded because they can be long and are only for display."""
        return self.staged_customers.select(
            *CUSTOMER_KEY, "segment", "segment_group", "crm_health_input"
        )

    @table
    def staged_products(self):
        return staging.stage_products(self.sources["products"])

    @table
    def staged_lines(self):
        return staging.stage_lines(
            self._bucketed_for("staged_lines", "subscription_line_items")
        )

    @table
    def staged_deals(self):
        return staging.stage_deals(
            self._bucketed_for("staged_deals", "opportunity_snapshots")
        )

    @table
    def staged_usage(self):
        return staging.stage_usage(self._bucketed_for("staged_usage", "usage_monthly"))

    @table
    def staged_payments(self):
        return staging.stage_payments(self.sources["payments_monthly"])

    @table
    def line_bounds(self):
        return calendar.line_bounds(self.staged_lines)

    @table
    def month_spine(self):
        return calendar.month_spine(
            self.line_bounds, self.sources["opportunity_snapshots"]
        )

    @table
    def segment_months(self):
        return calendar.segment_months(self.customer_profiles, self.month_spine)

    @table
    def closing_months(self):
        return calendar.closing_months(self.line_bounds)

    @table
    def line_months(self):
        return revenue.line_months(self.staged_lines)

    @table
    def customer_mrr(self):
        return revenue.customer_mrr(self.staged_lines)

    @table
    def account_months(self):
        return movements.account_months(self.customer_mrr, self.customer_profiles)

    @table
    def revenue_actuals(self):
        return revenue.revenue_actuals(self.account_months)

    @table
    def customer_bookings(self):
        return revenue.customer_bookings(self.staged_lines, self.customer_profiles)

    @table
    def bookings_vs_revenue(self):
        return revenue.bookings_vs_revenue(
            self.segment_months, self.customer_bookings, self.revenue_actuals
        )

    @table
    def arr_up_for_renewal(self):
        return revenue.arr_up_for_renewal(self.staged_lines, self.customer_profiles)

    @table
    def invoice_reconciliation(self):
        return revenue.invoice_reconciliation(self.customer_mrr, self.staged_payments)

    @table
    def customer_cohorts(self):
        return retention.customer_cohorts(self.staged_lines, self.customer_profiles)

    @table
    def cohort_survival(self):
        return retention.cohort_survival(self.customer_cohorts, self.customer_mrr)

    @table
    def churn_rates(self):
        return retention.churn_rates(
            self.customer_mrr, self.customer_profiles, self.closing_months
        )

    @table
    def arr_changes(self):
        return movements.arr_changes(self.account_months)

    @table
    def arr_bridge(self):
        return movements.arr_bridge(self.arr_changes)

    @table
    def actual_waterfall(self):
        return movements.actual_waterfall(self.arr_changes)

    @table
    def arr_price_quantity(self):
        return movements.arr_price_quantity(self.staged_lines, self.staged_products)

    @table
    def largest_changes(self):
        return movements.largest_changes(self.arr_changes)

    @table
    def top_arr_movers(self):
        return movements.top_arr_movers(
            self.largest_changes, self.staged_customers, self.customer_health
        )

    @table
    def revenue_concentration(self):
        return reliability.revenue_concentration(self.account_months)

    @table
    def usage_totals(self):
        return health.usage_totals(self.staged_usage)

    @table
    def usage_trend(self):
        return health.usage_trend(self.usage_totals)

    @table
    def customer_usage(self):
        return health.customer_usage(self.usage_trend, self.customer_profiles)

    @table
    def usage_p90(self):
        return health.usage_p90(self.customer_usage)

    @table
    def customer_health(self):
        scored_df = health.score_health(
            self.customer_usage, self.usage_p90, self.sources["health_weights_config"]
        )
        return scored_df.select(*health.HEALTH_COLUMNS)

    @table
    def deal_slippage(self):
        return deals.with_slippage(
            self.staged_deals, self.sources["slippage_config"]
        ).select(*deals.SLIPPAGE_COLUMNS)

    @table
    def renewals_due(self):
        return forecast.renewals_due(
            self.account_months, self.customer_health, self.closing_months
        )

    @table
    def scored_revenue(self):
        return forecast.scored_revenue(self.account_months, self.customer_health)

    @table
    def revenue_by_trend(self):
        return forecast.revenue_by_trend(self.scored_revenue)

    def _expansion_of(self, scored_df: DataFrame) -> DataFrame:
        return forecast.expansion_outlook(
            scored_df, self.sources["segment_config"], self.sources["scenario_config"]
        )

    @table
    def expansion_outlook(self):
        return self._expansion_of(self.scored_revenue)

    @table
    def expansion_totals(self):
        return self._expansion_of(self.revenue_by_trend)

    @table
    def expansion_forecast(self):
        return self.expansion_outlook.select(*forecast.EXPANSION_COLUMNS)

    def _valued_deals(self, predictions: DataFrame | None = None) -> DataFrame:
        config_dfs = (
            self.sources["stage_probability_config"],
            self.sources["scenario_config"],
        )
        return deals.with_weighted_value(self.staged_deals, *config_dfs, predictions)

    def _new_business(self, predictions: DataFrame | None = None) -> DataFrame:
        config_dfs = (
            self.sources[name]
            for name in (
                "stage_probability_config",
                "slippage_config",
                "scenario_config",
            )
        )
        return deals.new_business_outlook(self.staged_deals, *config_dfs, predictions)

    def _renewals(self, predictions: DataFrame | None = None) -> DataFrame:
        return forecast.renewal_outlook(
            self.renewals_due, self.sources["segment_config"], predictions
        )

    def _forecast_of(
        self, renewals_df: DataFrame, new_business_df: DataFrame
    ) -> DataFrame:
        return forecast.scenario_forecast(
            self.segment_months,
            renewals_df,
            new_business_df,
            self.expansion_totals,
            self.revenue_actuals,
        )

    @table
    def open_deal_coverage(self):
        config_dfs = (
            self.sources["stage_probability_config"],
            self.sources["scenario_config"],
        )
        return deals.open_deal_coverage(
            self.staged_deals, *config_dfs, self.revenue_actuals
        )

    @table
    def new_business_backtest(self):
        config_dfs = (
            self.sources["stage_probability_config"],
            self.sources["scenario_config"],
        )
        return replay.backtest_new_business(
            skew.repartition_unless_skewed(
                self.sources["opportunity_snapshots"], DEAL_KEY
            ),
            *config_dfs
        )

    @table
    def renewal_features(self):
        return features.renewal_features(
            self.staged_lines,
            self.customer_profiles,
            self.customer_mrr,
            self.customer_health,
            self.closing_months,
        )

    @table
    def deal_features(self):
        return features.deal_features(self.staged_deals)

    @table
    def tenant_training_sets(self):
        return features.tenant_training_sets(
            self.staged_lines, self.customer_mrr, self.customer_health
        )


class Marts(Facts):
    """Fact tables plus the forecast marts, which are either rule-based or use the selected models' predictions."""

    def __init__(self, sources: Sources, predictions: DataFrame | None = None):
        super().__init__(sources)
        self.predictions = predictions

    def with_predictions(self, predictions: DataFrame | None) -> "Marts":
        """Return new marts that use the given predictions and reuse the existing fact tables without recomputing them."""
        marts = self._blank(predictions)
        marts._tables = {
            name: future
            for name, future in self._tables.items()
            if hasattr(Facts, name)
        }
        marts._writers = {
            name: writer
            for name, writer in self._writers.items()
            if hasattr(Facts, name)
        }
        marts._inputs = {
            name: inputs
            for name, inputs in self._inputs.items()
            if hasattr(Facts, name)
        }
        return marts

    def _blank(self, predictions: DataFrame | None) -> "Marts":
        return Marts(self.sources, predictions)

    @table
    def deal_weighted_value(self):
        return self._valued_deals(self.predictions).select(
            *deals.WEIGHTED_VALUE_COLUMNS
        )

    @table
    def deal_probabilities(self):
        """Win probability per deal snapshot and scenario, with its source (model or rules)."""
        return self._valued_deals(self.predictions).select(
            *SNAPSHOT_KEY, "scenario", "p_close", "source"
        )

    @table
    def new_business_outlook(self):
        return self._new_business(self.predictions)

    @table
    def new_business_forecast(self):
        return self.new_business_outlook.select(*deals.NEW_BUSINESS_COLUMNS)

    @table
    def renewal_outlook(self):
        return self._renewals(self.predictions)

    @table
    def renewal_forecast(self):
        return self.renewal_outlook.select(*forecast.RENEWAL_COLUMNS)

    @table
    def scenario_forecast(self):
        return self._forecast_of(self.renewal_outlook, self.new_business_outlook)

    @table
    def rules_forecast(self):
        """Rule-based forecast without model predictions. Snapshots use it so that retraining is not reported as drift."""
        if self.predictions is None:
            return self.scenario_forecast
        return self._forecast_of(self._renewals(), self._new_business())

    @table
    def applied_probabilities(self):
        return applied_probabilities(self.renewal_outlook, self.new_business_outlook)

    @table
    def forecast_sources(self):
        renewal_dfs = self.renewal_outlook, self._renewals()
        new_business_dfs = self.new_business_outlook, self._new_business()
        return forecast_sources(
            self.scenario_forecast, renewal_dfs, new_business_dfs, self.expansion_totals
        )

    @table
    def arr_waterfall(self):
        return movements.arr_waterfall(self.scenario_forecast, self.actual_waterfall)

    @table
    def reconciliation_checks(self):
        return movements.reconciliation_checks(
            self.arr_waterfall, self.scenario_forecast
        )

    @table
    def customers_at_risk(self):
        return risk.customers_at_risk(
            self.renewal_outlook,
            self.customer_health,
            self.account_months,
            self.month_spine,
        )

    @table
    def churn_watchlist(self):
        return risk.churn_watchlist(self.customers_at_risk)

    @table
    def forecast_errors(self):
        return reliability.forecast_errors(self.scenario_forecast)

    @table
    def forecast_intervals(self):
        return reliability.forecast_intervals(self.forecast_errors)

    @table
    def customer_exposure(self):
        revenue_df = self.scored_revenue.join(self.closing_months, COMPANY_KEY)
        revenue_df = skew.repartition_for_ranking(
            revenue_df, SEGMENT_MONTH_KEY, CUSTOMER_KEY, copies=len(SCENARIOS)
        )
        return reliability.customer_exposure(
            self.renewal_outlook, self._expansion_of(revenue_df), self.expansion_totals
        )

    @table
    def forecast_confidence(self):
        return reliability.forecast_confidence(
            self.scenario_forecast, self.customer_exposure
        )

    @table
    def forecast_coverage(self):
        return reliability.forecast_coverage(
            self.scenario_forecast,
            self.arr_up_for_renewal,
            self.revenue_concentration,
            self.arr_waterfall,
        )

    @table
    def forecast_drivers(self):
        return summary.forecast_drivers(self.scenario_forecast)

    @table
    def executive_summary(self):
        return summary.executive_summary(
            self.scenario_forecast, self.forecast_intervals, self.forecast_confidence
        )


class MartsOver(Marts):
    """Marts in which some tables are loaded instead of computed. `overrides` maps table names to loader functions."""

    def __init__(
        self,
        overrides: Mapping[str, Callable[[], DataFrame]],
        sources: Sources,
        predictions: DataFrame | None,
    ):
        super().__init__(sources, predictions)
        self._given = overrides

    def _blank(self, predictions: DataFrame | None) -> Marts:
        return MartsOver(self._given, self.sources, predictions)

    def _resolve(self, define: Callable[..., DataFrame]) -> DataFrame:
        loader = self._given.get(define.__name__)
        return super()._resolve(wraps(define)(lambda _: loader()) if loader else define)
