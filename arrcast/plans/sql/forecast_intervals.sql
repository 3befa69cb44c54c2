WITH latest AS (
    SELECT company_id, segment, scenario, arg_max(wape_6m, month) FILTER (wape_6m IS NOT NULL) AS fallback
    FROM forecast_errors
    GROUP BY ALL
)
SELECT
    company_id, month, segment, scenario, forecast_mrr_total, actual_mrr, coalesce(wape_6m, fallback, 0) AS volatility,
    if(forecast_mrr_total * (1 - volatility) < 1e-6, 0, forecast_mrr_total * (1 - volatility)) AS forecast_lower,
    if(abs(forecast_mrr_total * (1 + volatility)) < 1e-6, 0, forecast_mrr_total * (1 + volatility)) AS forecast_upper
FROM forecast_errors JOIN latest USING (company_id, segment, scenario)
