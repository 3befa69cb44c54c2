"""Queries that run a job end to end and return its run summary."""

from pyspark.sql import DataFrame, SparkSession

from arrcast import graph
from arrcast.jobs import build, checks, modelling, publishing, runs
from arrcast.models import baselines, evaluation
from arrcast.plans.common import marts
from arrcast.plans.evaluation import BASELINE_INPUTS
from arrcast.quality.audits import TESTED_TABLES
from arrcast.session import run_concurrently
from arrcast.sources.deliveries import Sources
from arrcast.sources.scratch import create_scratch_folder
from arrcast.sources.warehouse import Warehouse


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table and count its rows and companies."""
    return build.compute_table_sizes(
        build.build_warehouse(Sources(spark, source_dir), Warehouse.temporary(spark))
    )


def audit_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts that have business rules and count the rows that violate each rule."""
    warehouse = Warehouse.temporary(spark)
    shared_tables = (
        *graph.COVERAGE_INPUTS,
        *graph.WATCHLIST_INPUTS,
        *graph.MOVER_INPUTS,
        *graph.FEATURE_INPUTS,
    )
    marts(spark, source_dir).store(
        *shared_tables,
        published=["staged_customers", *TESTED_TABLES],
        warehouse=warehouse
    )
    return checks.audit_warehouse(warehouse, TESTED_TABLES).rules


def warehouse_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table and count its null and duplicate keys."""
    built_tables = build.build_warehouse(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    )
    return checks.audit_keys(spark, built_tables.read)


def warehouse_column_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every table, counting the invalid values in each derived column during the write."""
    warehouse = Warehouse.temporary(spark)
    build.build_warehouse(Sources(spark, source_dir), warehouse)
    return checks.audit_written_columns(warehouse)


def check_dashboard_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the dashboard marts are not empty."""
    model = marts(spark, source_dir, *graph.CONFIDENCE_INPUTS, *graph.WATERFALL_INPUTS)
    return checks.check_dashboard_data(spark, model.read)


def export_artifacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the key marts and the baseline evaluation as CSV, and return control totals."""
    warehouse = Warehouse.temporary(spark)
    shared_tables = (
        *graph.CONFIDENCE_INPUTS,
        *graph.WATERFALL_INPUTS,
        *graph.WATCHLIST_INPUTS,
        *BASELINE_INPUTS,
    )
    model = marts(spark, source_dir).store(
        *shared_tables,
        published=["executive_summary", "arr_waterfall", "churn_watchlist"],
        warehouse=warehouse
    )
    predictions_df = baselines.baseline_scores(
        model.renewal_features, model.deal_features
    )
    scores_df = warehouse.replace("backtest_results", predictions_df)
    run_concurrently(
        spark,
        [
            lambda: warehouse.replace(
                "backtest_metrics", evaluation.classification_metrics(scores_df)
            ),
            lambda: modelling.write_calibration_bins(warehouse),
        ],
    )
    modelling.select_champions(warehouse)
    return publishing.export_artifacts(warehouse, create_scratch_folder(spark))


def model_release_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the ML models and check them against the quality gates."""
    return runs.model_release_check(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    )


def run_full_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the forecast that uses the champion models' predictions alongside the rule-based forecast."""
    return runs.run_full_forecast(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).beside_rules()


def forecast_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full forecast and return each company's model-based and rule-based shares."""
    return runs.run_full_forecast(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).marts.forecast_sources


def publish_report_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the pipeline from validation to reporting, treating failed data checks as warnings; one row per step."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    return runs.publish_report_pack(
        sources, warehouse, create_scratch_folder(spark), warn_only=True
    )
