"""Cross-company views for dashboards and the management report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrcast import graph
from arrcast.jobs import history, publishing
from arrcast.marts import risk
from arrcast.plans.common import marts
from arrcast.plans.forecast import forecast_drift
from arrcast.serving import portfolio, report
from arrcast.session import run_concurrently
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import Warehouse

KPI_INPUTS = (*graph.CONFIDENCE_INPUTS, *graph.COVERAGE_INPUTS, "forecast_confidence")


def _build_kpis(model: graph.Marts) -> DataFrame:
    return portfolio.portfolio_kpis(
        model.executive_summary, model.forecast_confidence, model.forecast_coverage
    )


def _build_waterfall(model: graph.Marts) -> DataFrame:
    return portfolio.portfolio_waterfall(
        model.arr_waterfall, model.reconciliation_checks
    )


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the headline KPIs per month and scenario."""
    return _build_kpis(marts(spark, source_dir, *KPI_INPUTS))


def forecast_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast versus actuals over time, with prediction intervals."""
    return portfolio.forecast_timeseries(
        marts(spark, source_dir, *graph.FORECAST_INPUTS).finish("forecast_intervals")
    )


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean absolute and percentage error over the last twelve reported months."""
    forecast_df = marts(spark, source_dir, *graph.FORECAST_INPUTS).finish(
        "scenario_forecast"
    )
    return portfolio.forecast_accuracy(portfolio.forecast_timeseries(forecast_df))


def trailing_year_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast, actuals, variance and confidence for the last twelve reported months."""
    summary_df = marts(spark, source_dir, *graph.CONFIDENCE_INPUTS).finish(
        "executive_summary"
    )
    return portfolio.trailing_year_review(summary_df)


def portfolio_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ARR waterfall across companies."""
    return _build_waterfall(marts(spark, source_dir, *graph.WATERFALL_INPUTS))


def portfolio_churn_risks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top twenty churn risks per month and segment filter."""
    model = marts(spark, source_dir, *graph.WATCHLIST_INPUTS)
    top_risks_df = risk.get_watchlist_top_n(
        model.customers_at_risk, portfolio.LISTED_RISKS
    )
    return portfolio.portfolio_churn_risks(top_risks_df, model.staged_customers)


def portfolio_top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten ARR movers per month and segment filter."""
    return portfolio.portfolio_top_movers(
        marts(spark, source_dir, *graph.MOVER_INPUTS).finish("top_arr_movers")
    )


def portfolio_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean coverage and concentration across companies."""
    return portfolio.portfolio_coverage(
        marts(spark, source_dir, *graph.COVERAGE_INPUTS).finish("forecast_coverage")
    )


def portfolio_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the drivers of forecast change across companies."""
    return portfolio.portfolio_drivers(
        marts(spark, source_dir, *graph.FORECAST_INPUTS).finish("forecast_drivers")
    )


def portfolio_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast drift since the last snapshot by month, scenario and segment."""
    return portfolio.portfolio_drift(forecast_drift(spark, source_dir))


def dashboard_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the months that have data in each dashboard mart, ranked newest first."""
    warehouse = Warehouse.temporary(spark)
    shared_tables = (
        *graph.CONFIDENCE_INPUTS,
        *graph.WATERFALL_INPUTS,
        *graph.WATCHLIST_INPUTS,
        *graph.MOVER_INPUTS,
    )
    marts(spark, source_dir).store(
        *shared_tables, published=publishing.SELECTOR_MARTS, warehouse=warehouse
    )
    return publishing.dashboard_months(warehouse)


def revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the management report and return its facts and actions for every reportable month."""
    warehouse = Warehouse.temporary(spark)
    model = marts(spark, source_dir)
    shared_tables = (*KPI_INPUTS, *graph.WATCHLIST_INPUTS, *graph.MOVER_INPUTS)
    build_marts = partial(
        model.store,
        *shared_tables,
        published=(*report.MARTS, "rules_forecast"),
        warehouse=warehouse
    )
    run_concurrently(
        spark,
        [build_marts, partial(history.record_recent, model.sources, warehouse, runs=1)],
    )
    drift_df = history.write_drift(warehouse)
    *section_dfs, _ = run_concurrently(
        spark,
        [
            lambda: materialize(
                portfolio.forecast_timeseries(model.forecast_intervals)
            ),
            lambda: materialize(_build_kpis(model)),
            lambda: materialize(_build_waterfall(model)),
            lambda: materialize(portfolio.portfolio_coverage(model.forecast_coverage)),
            lambda: materialize(
                portfolio.portfolio_churn_risks(
                    model.churn_watchlist, model.staged_customers
                )
            ),
            lambda: materialize(portfolio.portfolio_drift(drift_df)),
            lambda: publishing.write_report(warehouse, warehouse.path("report.md")),
        ],
    )
    return report.report_facts(*section_dfs)
