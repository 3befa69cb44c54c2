WITH totals AS (
    SELECT
        company_id, month, scenario, sum(cells.forecast_mrr_total) AS total_forecast_mrr,
        if(abs(sum(cells.actual_mrr)) < 1e-6, 0, sum(cells.actual_mrr)) AS total_actual_mrr,
        sum(forecast_mrr_renewal) AS renewal_mrr, sum(forecast_mrr_new_biz) AS new_biz_mrr,
        sum(forecast_mrr_expansion) AS expansion_mrr, avg(confidence_score) AS avg_confidence_score,
        sum(forecast_lower) AS forecast_lower, sum(forecast_upper) AS forecast_upper,
        if(total_actual_mrr > 0, total_actual_mrr, NULL) AS base
    FROM scenario_forecast AS cells
    JOIN forecast_confidence USING (company_id, month, segment, scenario)
    JOIN forecast_intervals USING (company_id, month, segment, scenario)
    GROUP BY company_id, month, scenario
)
SELECT
    company_id, month, scenario, total_forecast_mrr, total_actual_mrr, renewal_mrr, new_biz_mrr, expansion_mrr,
    total_forecast_mrr - total_actual_mrr AS forecast_error,
    coalesce(forecast_error / base, 0) AS forecast_error_pct,
    coalesce(total_actual_mrr / lag(base, 1) OVER history - 1, 0) AS growth_mom,
    coalesce(total_actual_mrr / lag(base, 12) OVER history - 1, 0) AS growth_yoy,
    avg_confidence_score, forecast_lower, forecast_upper
FROM totals
WINDOW history AS (PARTITION BY company_id, scenario ORDER BY month)
