"""Monthly usage from raw product events, which may arrive late or be duplicated."""

from pyspark.sql import DataFrame

from arrcast.functions import literal, named, utc_month
from arrcast.vocabulary import ALL, COMPANY_MONTH_KEY, FEATURE_MONTH_KEY

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def filter_attributed_events(events: DataFrame) -> DataFrame:
    """Return events that have a customer and a feature, with the monthly usage key columns. Does not deduplicate."""
    return events.filter(
        "customer_id IS NOT NULL AND feature_key IS NOT NULL"
    ).selectExpr(
        "event_id",
        "company_id",
        f"{utc_month('event_ts')} AS month",
        "customer_id",
        "lower(feature_key) AS feature_key",
        "user_id",
        "coalesce(event_count, 0) AS actions",
    )


def usage_rollup(events: DataFrame) -> DataFrame:
    """Deduplicate events, then count actions and distinct users per customer, month and feature."""
    return aggregate_monthly_usage(filter_attributed_events(events).distinct())


def aggregate_monthly_usage(deduplicated_events: DataFrame) -> DataFrame:
    """Compute the `usage_rollup` aggregates from already deduplicated `filter_attributed_events` output."""
    aggregations = named(
        usage_count="double(sum(actions))", active_users="int(count(DISTINCT user_id))"
    )
    return deduplicated_events.groupBy(*FEATURE_MONTH_KEY).agg(*aggregations)


def active_users_approx(events: DataFrame) -> DataFrame:
    """Estimate distinct users per company and month, by feature and across all features."""
    sketches = (
        filter_attributed_events(events)
        .filter("user_id IS NOT NULL")
        .groupBy(*COMPANY_MONTH_KEY, "feature_key")
        .agg(
            *named(
                users=f"hll_sketch_agg(xxhash64(customer_id, user_id), {HLL_LG_CONFIG_K})"
            )
        )
    )
    return (
        sketches.selectExpr(
            *COMPANY_MONTH_KEY,
            f"explode(array(feature_key, {literal(ALL)})) AS feature_key",
            "users",
        )
        .groupBy(*COMPANY_MONTH_KEY, "feature_key")
        .agg(*named(active_users="hll_sketch_estimate(hll_union_agg(users))"))
    )
