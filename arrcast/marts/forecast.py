"""Scenario forecast of renewals, expansion and new business per segment and month."""

from pyspark.sql import DataFrame

from arrcast.functions import array_of, clamp, formulas, named, snap
from arrcast.marts.health import LOW_HEALTH_THRESHOLD
from arrcast.marts.predictions import with_prediction
from arrcast.operators.reshape import cross_join_axis, explode_constants, union_by_name
from arrcast.operators.skew import force_sort_merge_join, repartition_for_sort
from arrcast.vocabulary import (
    FORECAST_KEY,
    COMPANY_KEY,
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    SCENARIOS,
    SEGMENT_MONTH_KEY,
    SLOPE_BUCKETS,
)

COMPONENTS = ("renewal", "new_biz", "expansion")

# Adjustments to a segment's baseline renewal probability for health score and usage trend.
HEALTH_ADJUSTMENT = """CASE
    WHEN health_score >= 8 THEN 0.05D
    WHEN health_score >= 6 THEN 0.02D
    WHEN health_score >= 4 THEN -0.05D
    ELSE -0.12D END"""
TREND_ADJUSTMENT = "CASE slope_bucket WHEN 'growing' THEN 0.03D WHEN 'declining' THEN -0.04D ELSE 0D END"
DEFAULT_HEALTH_SCORE = 5
IS_UNHEALTHY = f"health_in_month <= {LOW_HEALTH_THRESHOLD}"

# Clamp renewal probabilities so that no renewal is treated as certain or impossible.
RENEWAL_PROBABILITY_BOUNDS = (0.05, 0.99)

# Floor on a customer's monthly uplift, which limits contraction in every scenario.
MIN_UPLIFT = -0.02

RENEWAL_COLUMNS = [
    *CUSTOMER_KEY,
    "scenario",
    "month",
    "segment",
    "mrr_pre_renewal",
    "health_score",
    "slope_bucket",
    "p_renew",
    "forecast_mrr",
]
EXPANSION_COLUMNS = [
    *CUSTOMER_MONTH_KEY,
    "scenario",
    "segment",
    "slope_bucket",
    "uplift",
    "forecast_mrr",
]


def renewals_due(
    accounts: DataFrame, health: DataFrame, closing_months: DataFrame
) -> DataFrame:
    """Return customers due for renewal: those with revenue in their company's closing month and the month before.

    `health_score` and `slope_bucket` are the latest values before the closing month. `health_in_month`
    is the score in the closing month itself.
    """
    # Encode the slope bucket as an integer: a string would force a sort aggregate instead of a hash aggregate.
    slope_array = array_of(SLOPE_BUCKETS)
    slope_index = f"int(array_position({slope_array}, slope_bucket)) - 1"
    before_closing_filter = "FILTER (WHERE month < closing_month)"
    latest_health = (
        health.join(closing_months, COMPANY_KEY)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *named(
                last_score=f"max_by(health_score, month) {before_closing_filter}",
                last_slope=f"get({slope_array}, max_by({slope_index}, month) {before_closing_filter})",
                health_in_month="max(health_score) FILTER (WHERE month = closing_month)",
            )
        )
    )
    due_accounts = accounts.join(closing_months, COMPANY_KEY).filter(
        "month = closing_month AND arr_before IS NOT NULL"
    )
    due_accounts, latest_health = repartition_for_sort(
        CUSTOMER_KEY, due_accounts, latest_health
    )
    return due_accounts.join(latest_health, CUSTOMER_KEY, "left").selectExpr(
        *CUSTOMER_MONTH_KEY,
        "segment",
        "arr_before / 12 AS mrr_pre_renewal",
        f"coalesce(last_score, {DEFAULT_HEALTH_SCORE}) AS health_score",
        "coalesce(last_slope, 'flat') AS slope_bucket",
        "health_in_month",
    )


def renewal_outlook(
    due_renewals: DataFrame,
    segment_config: DataFrame,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Compute the probability and expected MRR of each due renewal under each scenario."""
    with_probabilities = with_prediction(
        due_renewals.join(segment_config, ["company_id", "segment"]),
        predictions,
        "renewals",
        "customer_id",
        "month",
    )
    p_rule_based = clamp(
        f"renewal_baseline_p + {HEALTH_ADJUSTMENT} + {TREND_ADJUSTMENT}",
        *RENEWAL_PROBABILITY_BOUNDS,
    )
    scenario_adjustment = "CASE scenario WHEN 'upside' THEN renewal_upside_add WHEN 'downside' THEN -renewal_downside_sub ELSE 0D END"
    return (
        explode_constants(with_probabilities, "scenario", SCENARIOS)
        .withColumns(
            formulas(
                p_renew=clamp(
                    f"coalesce(p_ml, {p_rule_based}) + {scenario_adjustment}",
                    *RENEWAL_PROBABILITY_BOUNDS,
                )
            )
        )
        .withColumns(formulas(forecast_mrr="mrr_pre_renewal * p_renew"))
        .select(*RENEWAL_COLUMNS, "source", "health_in_month")
    )


def scored_revenue(accounts: DataFrame, health: DataFrame) -> DataFrame:
    """Return the customer-months that have both revenue and a health score."""
    health_signals = health.selectExpr(
        *CUSTOMER_MONTH_KEY,
        "segment",
        "slope_bucket",
        "health_score AS health_in_month",
    )
    revenue, health_signals = repartition_for_sort(
        CUSTOMER_MONTH_KEY, accounts.select(*CUSTOMER_MONTH_KEY, "mrr"), health_signals
    )
    return force_sort_merge_join(revenue).join(health_signals, CUSTOMER_MONTH_KEY)


def revenue_by_trend(revenue: DataFrame) -> DataFrame:
    """Aggregate `scored_revenue` over customers with the same expansion rate, split by a low-health flag."""
    grouped = revenue.groupBy(
        *SEGMENT_MONTH_KEY, "slope_bucket", *named(unhealthy=IS_UNHEALTHY)
    )
    return grouped.agg(*named(mrr="sum(mrr)", n_rows="count(*)"))


def expansion_outlook(
    revenue: DataFrame, segment_config: DataFrame, scenario_config: DataFrame
) -> DataFrame:
    """Forecast expansion or contraction per scenario for each row of `scored_revenue` or `revenue_by_trend`."""
    trend_uplift_expr = """CASE slope_bucket
        WHEN 'growing' THEN expansion_growing_uplift_pct
        WHEN 'flat' THEN expansion_flat_uplift_pct
        ELSE expansion_declining_uplift_pct END"""
    with_uplift = revenue.join(segment_config, ["company_id", "segment"]).withColumns(
        formulas(trend_uplift=trend_uplift_expr)
    )
    scenario_adjustments = scenario_config.selectExpr(
        "scenario", "coalesce(expansion_adjustment, 0D) AS shift"
    )
    uplift_expr = f"greatest(trend_uplift + shift, {MIN_UPLIFT})"
    return cross_join_axis(with_uplift, scenario_adjustments).select(
        *revenue.columns,
        "scenario",
        *named(uplift=uplift_expr, forecast_mrr=f"mrr * {uplift_expr}"),
    )


def scenario_forecast(
    segment_months: DataFrame,
    renewals: DataFrame,
    new_business: DataFrame,
    expansion: DataFrame,
    actuals: DataFrame,
) -> DataFrame:
    """Return the three MRR components, their total and the actuals per forecast key, filling gaps with zero."""
    components = union_by_name(
        df.selectExpr(*FORECAST_KEY, f"forecast_mrr AS {name}")
        for name, df in zip(COMPONENTS, (renewals, new_business, expansion))
    )
    component_totals = components.groupBy(*FORECAST_KEY).agg(
        *named(**{name: snap(f"sum({name})") for name in COMPONENTS})
    )
    forecast_grid = explode_constants(
        segment_months.join(actuals, SEGMENT_MONTH_KEY, "left"), "scenario", SCENARIOS
    )
    mrr_exprs = {f"forecast_mrr_{name}": f"coalesce({name}, 0D)" for name in COMPONENTS}
    return forecast_grid.join(component_totals, FORECAST_KEY, "left").select(
        *FORECAST_KEY,
        *named(
            **mrr_exprs,
            forecast_mrr_total=snap(" + ".join(mrr_exprs.values())),
            actual_mrr="coalesce(mrr, 0D)",
        ),
    )
