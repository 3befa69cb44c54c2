"""Staging queries that return the latest, standardised version of each source record."""

from pyspark.sql import DataFrame, SparkSession

from arrcast.plans.common import marts


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension."""
    return marts(spark, source_dir).staged_customers


def staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension."""
    return marts(spark, source_dir).staged_products


def staged_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of every contract line."""
    return marts(spark, source_dir).staged_lines


def staged_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of every deal snapshot."""
    return marts(spark, source_dir).staged_deals


def staged_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest usage per customer, month and feature."""
    return marts(spark, source_dir).staged_usage


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date spine of reporting months."""
    return marts(spark, source_dir).month_spine
