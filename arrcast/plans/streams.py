"""Streaming queries that process all available source data and return the resulting live tables."""

from pyspark.sql import DataFrame, SparkSession

from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import Warehouse
from arrcast.streaming import corrections, telemetry


def stream_usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly usage aggregated from the stream of product events."""
    return telemetry.live_usage_rollup(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).catch_up()


def stream_customer_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer MRR from the stream of contract lines and their corrections."""
    return corrections.live_customer_mrr(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).catch_up()


def stream_deal_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deal's current state from the stream of snapshots."""
    return corrections.live_deal_state(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).catch_up()


def stream_usage_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with declining usage from the stream of monthly usage loads."""
    return corrections.live_usage_alerts(
        Sources(spark, source_dir), Warehouse.temporary(spark)
    ).catch_up()
