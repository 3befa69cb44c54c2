"""Management reporting: forecast drivers and company-level totals."""

from pyspark.sql import DataFrame

from arrcast.functions import formulas, named, over, snap
from arrcast.marts.forecast import COMPONENTS
from arrcast.operators.reshape import union_by_name
from arrcast.vocabulary import FORECAST_KEY, SERIES_KEY

COMPANY_CELL_KEYS = ["company_id", "month", "scenario"]


def forecast_drivers(forecast: DataFrame) -> DataFrame:
    """Break down the month-over-month forecast change by component and identify the top driver.

    The total is the sum of its components, so the residual is always zero.
    """

    def delta_expr(column: str) -> str:
        return snap(f"{column} - lag({column}, 1, 0D) {over(SERIES_KEY, 'month')}")

    deltas = {
        f"{name}_delta": delta_expr(f"forecast_mrr_{name}") for name in COMPONENTS
    }
    max_abs_delta = f"greatest({', '.join(f'abs({delta})' for delta in deltas)})"
    when_clauses = " ".join(
        f"WHEN abs({name}_delta) THEN '{name}'" for name in COMPONENTS
    )
    return forecast.select(
        *FORECAST_KEY,
        "forecast_mrr_total",
        *named(
            forecast_delta=delta_expr("forecast_mrr_total"),
            **deltas,
            residual_delta="0D",
        ),
    ).withColumns(
        formulas(
            top_driver=f"CASE {max_abs_delta} WHEN 0 THEN 'residual' {when_clauses} END",
            top_driver_share=f"try_divide({max_abs_delta}, abs(forecast_delta))",
        )
    )


def executive_summary(
    forecast: DataFrame, intervals: DataFrame, confidence: DataFrame
) -> DataFrame:
    """Summarise forecast, actuals, growth, confidence and forecast bounds per company, month and scenario.

    The three inputs have the same forecast keys, so a union and aggregation avoids a join.
    """

    def relative_change_expr(delta: str, base: str) -> str:
        return f"if({base} > 0, {snap(f'({delta}) / {base}')}, 0D)"

    sum_columns = {
        "total_forecast_mrr": "forecast_mrr_total",
        "total_actual_mrr": "actual_mrr",
        **{f"{name}_mrr": f"forecast_mrr_{name}" for name in COMPONENTS},
    }
    bound_columns = {
        "forecast_lower": "forecast_lower",
        "forecast_upper": "forecast_upper",
    }
    scenario_window = over(["company_id", "scenario"], "month")
    error = snap("total_forecast_mrr - total_actual_mrr")
    return (
        union_by_name(
            [
                forecast,
                intervals.select(*FORECAST_KEY, *bound_columns),
                confidence.select(*FORECAST_KEY, "confidence_score"),
            ]
        )
        .groupBy(*COMPANY_CELL_KEYS)
        .agg(
            *named(
                **{
                    name: snap(f"sum({column})")
                    for name, column in (sum_columns | bound_columns).items()
                },
                avg_confidence_score="avg(confidence_score)",
            )
        )
        .withColumns(formulas(month_ago=f"lag(total_actual_mrr) {scenario_window}"))
        .withColumns(formulas(year_ago=f"lag(total_actual_mrr, 12) {scenario_window}"))
        .select(
            *COMPANY_CELL_KEYS,
            *sum_columns,
            *named(
                forecast_error=error,
                forecast_error_pct=relative_change_expr(error, "total_actual_mrr"),
                growth_mom=relative_change_expr(
                    "total_actual_mrr - month_ago", "month_ago"
                ),
                growth_yoy=relative_change_expr(
                    "total_actual_mrr - year_ago", "year_ago"
                ),
            ),
            "avg_confidence_score",
            *bound_columns,
        )
    )
