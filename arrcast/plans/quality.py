"""Data quality checks on the source data."""

from pyspark.sql import DataFrame, SparkSession

from arrcast.jobs import checks
from arrcast.plans.common import marts
from arrcast.quality import integrity, plausibility
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import Warehouse


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in the raw data and flag whether their values conflict."""
    return integrity.duplicate_keys(Sources(spark, source_dir))


def value_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing, unknown and out-of-range values in each company's staged data."""
    model = marts(spark, source_dir)
    table_names = ("staged_customers", "staged_lines", "staged_deals", "staged_usage")
    return integrity.count_value_violations(
        {name: model.read(name) for name in table_names}
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer and product IDs that are missing from the master data."""
    model = marts(spark, source_dir)
    return integrity.find_orphan_references(
        model.staged_customers,
        model.staged_products,
        model.staged_lines,
        model.staged_deals,
        model.staged_usage,
    )


def config_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find missing config rows that a company's data requires."""
    model = marts(spark, source_dir)
    return integrity.find_missing_config(
        model.staged_customers, model.staged_deals, model.sources
    )


def audit_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the manually maintained settings for missing values, duplicate keys, unknown labels and invalid numbers."""
    return checks.audit_settings(Sources(spark, source_dir))


def segment_mix_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each company's segment mix against the target."""
    return plausibility.segment_mix_check(marts(spark, source_dir).staged_customers)


def logo_churn_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each company's annualised logo churn against its target range."""
    model = marts(spark, source_dir, "staged_lines")
    return plausibility.logo_churn_check(model.staged_lines, model.staged_customers)


def concentration_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the top five customers' share of each company's closing ARR."""
    model = marts(spark, source_dir, "staged_lines", "line_bounds")
    return plausibility.concentration_check(
        model.staged_lines, model.staged_customers, model.closing_months
    )


def deal_flow_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each company's win rate and share of deals that regress to an earlier stage."""
    return plausibility.deal_flow_check(marts(spark, source_dir).staged_deals)


def usage_signal_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each company's usage varies and is consistent with its CRM scores."""
    model = marts(spark, source_dir)
    return plausibility.usage_signal_check(model.staged_usage, model.staged_customers)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the volumes, cancellations and typical line values in each company's source data."""
    model = marts(spark, source_dir, "staged_lines")
    return plausibility.source_profile(
        model.staged_customers, model.staged_lines, model.staged_deals
    )


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the five plausibility checks and return whether each company passes."""
    return checks.validate_sources(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    )


def source_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every failed plausibility metric with its value and allowed range."""
    warehouse = Warehouse.temporary(spark)
    checks.validate_sources(Sources(spark, source_dir), warehouse)
    return warehouse.read("source_failures")
