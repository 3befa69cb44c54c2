"""Customer product usage metrics and the health score derived from them."""

from pyspark.sql import DataFrame

from arrcast.functions import clamp, formulas, named, over, rounded
from arrcast.operators.percentiles import exact_percentile
from arrcast.operators.skew import avoid_broadcast_if_large
from arrcast.vocabulary import COMPANY_MONTH_KEY, CUSTOMER_KEY, CUSTOMER_MONTH_KEY

# Inclusive thresholds for growing and declining usage per user, relative to two observations earlier.
GROWTH_FACTOR = 1.05
DECLINE_FACTOR = 0.95

# Usage trend component of the health score, before weighting.
TREND_SCORE = "CASE slope_bucket WHEN 'declining' THEN 0.2D WHEN 'flat' THEN 0.5D WHEN 'growing' THEN 0.8D END"

# Scores range from 1 to 10. Customers at or below this threshold are unhealthy.
LOW_HEALTH_THRESHOLD = 4

BENCHMARK_PERCENTILE = 0.9

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
APPROX_PERCENTILE_ACCURACY = 1000

HEALTH_COLUMNS = [
    *CUSTOMER_MONTH_KEY,
    "segment",
    "segment_group",
    "crm_health_input",
    "usage_per_user",
    "trailing_usage_per_user",
    "slope_bucket",
    "health_raw",
    "health_score",
]


def usage_totals(usage: DataFrame) -> DataFrame:
    """Aggregate staged usage across features per customer and month."""
    return usage.groupBy(*CUSTOMER_MONTH_KEY).agg(
        *named(
            usage_total="sum(usage_count)",
            active_users_total="sum(active_users)",
            usage_per_user="try_divide(sum(usage_count), sum(active_users))",
        )
    )


def _with_usage_trend(totals: DataFrame) -> DataFrame:
    """Compare each month with the customer's earlier observations; months without usage are skipped."""
    customer_window = over(CUSTOMER_KEY, "month")
    with_lags = totals.withColumns(
        formulas(
            last_usage_per_user=f"lag(usage_per_user) {customer_window}",
            compared_month=f"lag(month, 2) {customer_window}",
            compared_usage_per_user=f"lag(usage_per_user, 2) {customer_window}",
            next_month=f"lead(month) {customer_window}",
        )
    )
    slope_expr = f"""CASE
        WHEN usage_per_user >= compared_usage_per_user * {GROWTH_FACTOR} THEN 'growing'
        WHEN usage_per_user <= compared_usage_per_user * {DECLINE_FACTOR} THEN 'declining'
        ELSE 'flat' END"""
    return with_lags.withColumns(formulas(slope_bucket=slope_expr))


def usage_trend(totals: DataFrame) -> DataFrame:
    """Add the trailing average of usage per user over three observations, and the trend direction."""
    trailing_columns = (
        "compared_usage_per_user",
        "last_usage_per_user",
        "usage_per_user",
    )
    trailing_sum = " + ".join(f"coalesce({column}, 0D)" for column in trailing_columns)
    non_null_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in trailing_columns
    )
    return _with_usage_trend(totals).selectExpr(
        *totals.columns,
        f"try_divide({trailing_sum}, {non_null_count}) AS trailing_usage_per_user",
        "slope_bucket",
    )


def usage_alerts(totals: DataFrame) -> DataFrame:
    """Return customers whose latest usage is declining, with the two observations that were compared."""
    declining = _with_usage_trend(totals).filter(
        "next_month IS NULL AND slope_bucket = 'declining'"
    )
    return declining.select(
        *CUSTOMER_MONTH_KEY,
        "usage_per_user",
        "compared_month",
        "compared_usage_per_user",
    )


def customer_usage(trend: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich the usage trend with the CRM attributes needed for health scoring (null for unknown customers).

    Joining here, while the data is still partitioned by customer, avoids a shuffle during health scoring.
    """
    usage_signals = trend.select(
        *CUSTOMER_MONTH_KEY, "usage_per_user", "trailing_usage_per_user", "slope_bucket"
    )
    crm_attributes = customers.select(
        *CUSTOMER_KEY, "segment", "segment_group", "crm_health_input"
    )
    return usage_signals.join(
        avoid_broadcast_if_large(crm_attributes), CUSTOMER_KEY, "left"
    )


def usage_p90(totals: DataFrame) -> DataFrame:
    """Compute the exact 90th percentile of usage per user for each company and month."""
    percentiles = exact_percentile(
        totals, COMPANY_MONTH_KEY, "usage_per_user", BENCHMARK_PERCENTILE
    )
    return percentiles.withColumnRenamed("percentile", "p90_usage_per_user")


def usage_p90_approx(totals: DataFrame) -> DataFrame:
    """Approximate `usage_p90` in a single pass."""
    p90_expr = f"percentile_approx(usage_per_user, {BENCHMARK_PERCENTILE}, {APPROX_PERCENTILE_ACCURACY})"
    return totals.groupBy(*COMPANY_MONTH_KEY).agg(
        *named(n_values="count(usage_per_user)", p90_usage_per_user=p90_expr)
    )


def score_health(
    usage: DataFrame, benchmarks: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add `health_raw` (0..1) and `health_score` (1..10) to `customer_usage` rows.

    The score is a weighted sum of the account team's CRM rating, usage relative to the company's 90th
    percentile and the usage trend. A null usage ratio gets the maximum usage score. Unknown customers
    and those whose company has no weights for their segment group are dropped.
    """
    weighted_score = f"""coalesce(crm_health_input / 10D, default_crm_if_null) * weight_crm
        + least(1D, try_divide(usage_per_user, p90_usage_per_user)) * weight_usage
        + {TREND_SCORE} * weight_trend"""
    return (
        usage.join(weights, ["company_id", "segment_group"])
        .join(benchmarks, COMPANY_MONTH_KEY)
        .withColumns(formulas(health_raw=clamp(weighted_score, 0.0, 1.0)))
        .withColumns(formulas(health_score=f"1 + int({rounded('9 * health_raw', 9)})"))
    )
