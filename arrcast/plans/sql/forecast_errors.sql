SELECT
    company_id, month, segment, scenario, forecast_mrr_total, actual_mrr,
    forecast_mrr_total - actual_mrr AS error, abs(error) AS abs_error, abs_error / nullif(actual_mrr, 0) AS ape,
    if(abs(sum(actual_mrr) OVER recent) < 1e-6, NULL, sum(abs_error) OVER recent / sum(actual_mrr) OVER recent) AS wape_6m
FROM scenario_forecast
WINDOW recent AS (PARTITION BY company_id, segment, scenario ORDER BY month ROWS 5 PRECEDING)
