"""Queries for historical recurring revenue: actuals, bookings, movements and retention."""

from pyspark.sql import DataFrame, SparkSession

from arrcast.graph import MOVER_INPUTS
from arrcast.jobs import incremental, segment_history
from arrcast.plans.common import marts
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import Warehouse


def line_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every contract line's MRR for each month it covers."""
    return marts(spark, source_dir).line_months


def customer_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return MRR and ARR per customer and month."""
    return marts(spark, source_dir).customer_mrr


def revenue_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual MRR per company, month and segment."""
    return marts(spark, source_dir).revenue_actuals


def incremental_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the restatements caused by merging the last six months of loads into the stored actuals."""
    return incremental.compute_restatements_since(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    )


def customer_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return contracted value per customer and start month."""
    return marts(spark, source_dir).customer_bookings


def bookings_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return booked versus recognised ARR by month and segment."""
    return marts(spark, source_dir, "customer_profiles").bookings_vs_revenue


def arr_up_for_renewal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ARR on contract lines that end within three months."""
    return marts(spark, source_dir).arr_up_for_renewal


def invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile contracted MRR against invoices and cash."""
    return marts(spark, source_dir).invoice_reconciliation


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's cohort: the start month of their first contract."""
    return marts(spark, source_dir).customer_cohorts


def cohort_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer and revenue retention by cohort, segment and tenure."""
    return marts(spark, source_dir, "customer_cohorts").cohort_survival


def churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly gross, net and logo churn."""
    return marts(spark, source_dir).churn_rates


def arr_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's monthly ARR change and its movement type."""
    return marts(spark, source_dir).arr_bridge


def arr_price_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose revenue changes into seat and price effects."""
    return marts(spark, source_dir).arr_price_quantity


def top_arr_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten largest ARR changes per company, month and segment."""
    return marts(spark, source_dir, *MOVER_INPUTS).finish("top_arr_movers")


def customer_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's segment history, with the revenue earned in each validity period."""
    return _merge_segments(Sources(spark, source_dir), Warehouse.temporary(spark))


def actuals_by_past_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual MRR by company, month and point-in-time customer segment."""
    warehouse = Warehouse.temporary(spark)
    _merge_segments(Sources(spark, source_dir), warehouse)
    return segment_history.read_actuals_by_past_segment(warehouse)


def _merge_segments(sources: Sources, warehouse: Warehouse) -> DataFrame:
    return segment_history.merge_segment_history(
        sources["customers"], sources["subscription_line_items"], warehouse
    )
