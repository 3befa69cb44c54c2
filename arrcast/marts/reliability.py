"""Forecast reliability metrics: errors, intervals, confidence, coverage and drift."""

from pyspark.sql import DataFrame

from arrcast.functions import NOISE, formulas, named, over, ratio_or_zero, rounded, snap
from arrcast.marts.forecast import IS_UNHEALTHY
from arrcast.operators.ranking import top_n_per_key, sum_top_n
from arrcast.operators.reshape import union_by_name
from arrcast.operators.skew import repartition_by_keys, estimate_task_count
from arrcast.vocabulary import FORECAST_KEY, CUSTOMER_KEY, SEGMENT_MONTH_KEY, SERIES_KEY

ERROR_WINDOW_MONTHS = 6
TOP_CUSTOMERS = 5
DRIFT_LIMIT = 0.10

# Target bytes of the outlooks' source Parquet per task when aggregating and ranking the closing month.
OUTLOOK_BYTES_PER_TASK = 16 * 2**20

# Each type of exposure lowers the confidence score by a weighted penalty.
CONFIDENCE_SCORE = (
    "100 * (1 - 0.40D * low_health_share - 0.35D * new_biz_share - 0.25D * top5_share)"
)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compare the forecast with actuals, including the trailing six-month weighted absolute percentage error (WAPE)."""
    trailing_window = over(SERIES_KEY, "month", f"{ERROR_WINDOW_MONTHS - 1} PRECEDING")
    abs_error = "abs(forecast_mrr_total - actual_mrr)"
    trailing_actuals = snap(f"sum(actual_mrr) {trailing_window}")
    return forecast.select(
        *FORECAST_KEY,
        "forecast_mrr_total",
        "actual_mrr",
        *named(
            error="forecast_mrr_total - actual_mrr",
            abs_error=abs_error,
            ape=f"try_divide({abs_error}, actual_mrr)",
            wape_6m=f"try_divide(sum({abs_error}) {trailing_window}, {trailing_actuals})",
        ),
    )


def forecast_intervals(errors: DataFrame) -> DataFrame:
    """Compute forecast bounds from the trailing WAPE, falling back to the series' latest non-null WAPE."""
    series_window = over(
        SERIES_KEY, "month", "BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    volatility = f"coalesce(wape_6m, last(wape_6m) IGNORE NULLS {series_window}, 0D)"
    return errors.selectExpr(
        *FORECAST_KEY, "forecast_mrr_total", "actual_mrr", f"{volatility} AS volatility"
    ).withColumns(
        formulas(
            forecast_lower=snap("greatest(forecast_mrr_total * (1 - volatility), 0D)"),
            forecast_upper=snap("forecast_mrr_total * (1 + volatility)"),
        )
    )


def customer_exposure(
    renewals: DataFrame, expansion: DataFrame, expansion_totals: DataFrame
) -> DataFrame:
    """Sum forecast MRR per forecast key for all existing customers, the top five and the unhealthy ones.

    All inputs are outlooks. `expansion` is per customer, with the company's `closing_month` on
    every row, and `expansion_totals` is the same outlook aggregated by trend.
    """
    columns = [*FORECAST_KEY, "customer_id", "forecast_mrr"]
    # Renewals fall in the closing month, so only that month can have two rows per customer to aggregate.
    closing_rows = union_by_name(
        [
            renewals.select(*columns),
            expansion.filter("month = closing_month").select(*columns),
        ]
    )
    closing_totals = (
        repartition_by_keys(
            closing_rows,
            CUSTOMER_KEY,
            estimate_task_count(closing_rows, OUTLOOK_BYTES_PER_TASK),
        )
        .groupBy(*FORECAST_KEY, "customer_id")
        .agg(*named(forecast_mrr="sum(forecast_mrr)"))
    )
    amounts = union_by_name(
        [closing_totals, expansion.filter("month != closing_month").select(*columns)]
    )
    top_customers = top_n_per_key(
        amounts.selectExpr(*FORECAST_KEY, "forecast_mrr AS top"),
        FORECAST_KEY,
        "top DESC",
        TOP_CUSTOMERS,
        "place",
    )
    unhealthy_mrr = "sum(forecast_mrr) FILTER (WHERE unhealthy)"
    aggregations = named(
        total="sum(forecast_mrr)", unhealthy_total=unhealthy_mrr, top_total="sum(top)"
    )
    parts = [
        top_customers,
        renewals.withColumns(formulas(unhealthy=IS_UNHEALTHY)),
        expansion_totals,
    ]
    return union_by_name(parts).groupBy(*FORECAST_KEY).agg(*aggregations)


def forecast_confidence(forecast: DataFrame, exposure: DataFrame) -> DataFrame:
    """Score confidence out of 100, penalising exposure to unhealthy customers, new business and the top five accounts."""

    def share_expr(numerator: str, denominator: str) -> str:
        return f"if({denominator} >= {NOISE}, least(coalesce({numerator}, 0D) / {denominator}, 1D), 0D)"

    shares = {
        "low_health_share": share_expr("unhealthy_total", "forecast_mrr_total"),
        "new_biz_share": share_expr("forecast_mrr_new_biz", "forecast_mrr_total"),
        "top5_share": share_expr("top_total", "total"),
    }
    return (
        forecast.join(exposure, FORECAST_KEY, "left")
        .withColumns(formulas(**shares))
        .selectExpr(
            *FORECAST_KEY,
            f"bigint(round({CONFIDENCE_SCORE})) AS confidence_score",
            *shares,
        )
    )


def revenue_concentration(accounts: DataFrame) -> DataFrame:
    """Compute the top five customers' share of ARR per segment and month."""
    totals = sum_top_n(
        accounts, SEGMENT_MONTH_KEY, "arr", TOP_CUSTOMERS, members=CUSTOMER_KEY
    )
    return totals.selectExpr(
        *SEGMENT_MONTH_KEY, f"{ratio_or_zero('top_total', snap('total'))} AS top5_share"
    )


def forecast_coverage(
    forecast: DataFrame,
    up_for_renewal: DataFrame,
    concentration: DataFrame,
    waterfall: DataFrame,
) -> DataFrame:
    """Compute governance ratios per forecast key.

    The next quarter is estimated as the row's own forecast times the number of months left in the
    series, up to three. That estimate is annualised (multiplied by four) for comparison with renewing ARR.
    """
    months_ahead = (
        f"count(*) {over(SERIES_KEY, 'month', 'BETWEEN 1 FOLLOWING AND 3 FOLLOWING')}"
    )
    new_biz_share = ratio_or_zero("forecast_mrr_new_biz", "forecast_mrr_total")
    return (
        forecast.withColumns(formulas(months_ahead=months_ahead))
        .join(waterfall.select(*FORECAST_KEY, "new_arr", "ending_arr"), FORECAST_KEY)
        .join(up_for_renewal, SEGMENT_MONTH_KEY, "left")
        .join(concentration, SEGMENT_MONTH_KEY, "left")
        .select(
            *FORECAST_KEY,
            *named(
                new_biz_coverage_ratio=f"if(months_ahead > 0, {new_biz_share}, 0D)",
                renewal_coverage_ratio=ratio_or_zero(
                    "renewing_arr", "4 * months_ahead * forecast_mrr_total"
                ),
                concentration_ratio_top5="coalesce(top5_share, 0D)",
                new_logo_share="try_divide(new_arr, ending_arr)",
            ),
        )
    )


def forecast_drift(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compute the drift from a previous forecast per forecast key, flagging changes of more than 10%."""
    current_totals = current.selectExpr(
        *FORECAST_KEY, "forecast_mrr_total AS forecast_current"
    )
    previous_totals = previous.selectExpr(
        *FORECAST_KEY, "forecast_mrr_total AS forecast_previous"
    )
    return (
        current_totals.join(previous_totals, FORECAST_KEY)
        .withColumns(formulas(drift=snap("forecast_current - forecast_previous")))
        .withColumns(formulas(drift_pct="try_divide(drift, forecast_previous)"))
        .withColumns(
            formulas(
                drift_flag=f"coalesce({rounded('abs(drift_pct)', 9)} > {DRIFT_LIMIT}, false)"
            )
        )
    )
