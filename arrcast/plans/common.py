"""Shared setup used by most queries."""

from pyspark.sql import SparkSession

from arrcast.graph import Marts
from arrcast.sources.deliveries import Sources


def marts(spark: SparkSession, source_dir: str, *shared_tables: str) -> Marts:
    """Build the rule-based revenue model over a source directory, materializing `shared_tables` for reuse."""
    return Marts(Sources(spark, source_dir)).store(*shared_tables)
