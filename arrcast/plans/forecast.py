"""Queries for the scenario forecast, its components, and the marts on its drivers and reliability."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrcast import graph
from arrcast.jobs import history
from arrcast.marts import deals
from arrcast.plans.common import marts
from arrcast.session import run_concurrently
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import Warehouse


def deal_slippage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the expected first revenue month for each deal snapshot."""
    return marts(spark, source_dir).deal_slippage


def deal_weighted_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the win probability and weighted value per deal snapshot and scenario."""
    return marts(spark, source_dir).deal_weighted_value


def stage_win_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stage's observed long-run win probability, for comparison with the configured value."""
    return deals.stage_win_probabilities(marts(spark, source_dir).staged_deals)


def open_deal_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly open deal value, unweighted and stage-weighted, as a multiple of the company's ARR."""
    return marts(
        spark, source_dir, "staged_deals", "revenue_actuals"
    ).open_deal_coverage


def renewal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the renewal probability and expected MRR per customer and scenario."""
    return marts(spark, source_dir, *graph.RENEWAL_INPUTS).finish("renewal_forecast")


def expansion_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the expected MRR expansion or contraction for each customer."""
    return marts(spark, source_dir, *graph.ACCOUNT_INPUTS).finish("expansion_forecast")


def new_business_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the expected MRR from each new-business deal."""
    return marts(spark, source_dir).new_business_forecast


def scenario_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly forecast by segment and scenario, with the actuals."""
    return marts(spark, source_dir, *graph.FORECAST_INPUTS).finish("scenario_forecast")


def arr_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly ARR waterfall with net and gross retention."""
    return marts(spark, source_dir, *graph.WATERFALL_INPUTS).finish("arr_waterfall")


def reconciliation_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every waterfall row and every forecast reconciles."""
    return marts(spark, source_dir, *graph.WATERFALL_INPUTS).finish(
        "reconciliation_checks"
    )


def churn_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's at-risk customers, ranked and with risk reasons."""
    return marts(spark, source_dir, *graph.WATCHLIST_INPUTS).finish("churn_watchlist")


def forecast_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast versus actuals, with the trailing six-month error."""
    return marts(spark, source_dir, *graph.FORECAST_INPUTS).finish("forecast_errors")


def forecast_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return prediction intervals based on recent forecast error."""
    return marts(spark, source_dir, *graph.FORECAST_INPUTS).finish("forecast_intervals")


def forecast_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a confidence score for every forecast row."""
    return marts(spark, source_dir, *graph.CONFIDENCE_INPUTS).finish(
        "forecast_confidence"
    )


def forecast_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return coverage, concentration and new-logo ratios for every forecast row."""
    return marts(spark, source_dir, *graph.COVERAGE_INPUTS).finish("forecast_coverage")


def forecast_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's forecast change by component."""
    return marts(spark, source_dir, *graph.FORECAST_INPUTS).finish("forecast_drivers")


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast, actuals, growth, confidence and prediction intervals per company, month and scenario."""
    return marts(spark, source_dir, *graph.CONFIDENCE_INPUTS).finish(
        "executive_summary"
    )


def forecast_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the forecast as of the start of each of the last two months with deals, and return the history."""
    warehouse = Warehouse.temporary(spark)
    history.record_recent(Sources(spark, source_dir), warehouse, runs=2)
    return history.forecast_history(warehouse)


def forecast_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each forecast row's drift since the start of the last month with deals."""
    warehouse = Warehouse.temporary(spark)
    model = marts(spark, source_dir)
    build_marts = partial(
        model.store,
        *graph.FORECAST_INPUTS,
        published=["rules_forecast"],
        warehouse=warehouse
    )
    run_concurrently(
        spark,
        [build_marts, partial(history.record_recent, model.sources, warehouse, runs=1)],
    )
    return history.write_drift(warehouse)


def backtest_new_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each past month's point-in-time new-business forecast with the revenue later won."""
    return marts(spark, source_dir).new_business_backtest
