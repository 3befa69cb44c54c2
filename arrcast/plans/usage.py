"""Product usage and customer health."""

from pyspark.sql import DataFrame, SparkSession

from arrcast.graph import HEALTH_INPUTS
from arrcast.jobs import incremental
from arrcast.marts import health, telemetry
from arrcast.plans.common import marts
from arrcast.sources.deliveries import Sources
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import COMPANY_MONTH_KEY, CUSTOMER_MONTH_KEY


def usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's monthly usage per user, with its trailing average and trend."""
    return marts(spark, source_dir).usage_trend


def usage_p90(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of usage per user by company and month."""
    return health.usage_p90(
        materialize(
            marts(spark, source_dir).usage_totals.select(
                *COMPANY_MONTH_KEY, "usage_per_user"
            )
        )
    )


def usage_p90_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate `usage_p90` in a single pass, with a relative rank error of 0.001."""
    return health.usage_p90_approx(marts(spark, source_dir).usage_totals)


def customer_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly health score for each customer."""
    return marts(spark, source_dir, *HEALTH_INPUTS).customer_health


def customer_health_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute health scores using the approximate 90th percentile, which is included in the output."""
    model = marts(spark, source_dir, "customer_usage")
    approx_p90_df = materialize(health.usage_p90_approx(model.customer_usage))
    return health.score_health(
        model.customer_usage, approx_p90_df, model.sources["health_weights_config"]
    ).select(
        *CUSTOMER_MONTH_KEY,
        "segment",
        "usage_per_user",
        "slope_bucket",
        "p90_usage_per_user",
        "health_raw",
        "health_score"
    )


def usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge raw product events into the monthly usage table and return the result."""
    return incremental.merge_usage(
        Sources(spark, source_dir)["usage_events"], Warehouse.temporary(spark)
    )


def active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly active users per company, by feature and overall."""
    return telemetry.active_users_approx(Sources(spark, source_dir)["usage_events"])
