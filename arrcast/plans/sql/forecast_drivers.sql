WITH changes AS (
    SELECT
        company_id, month, segment, scenario, forecast_mrr_total,
        forecast_mrr_total - lag(forecast_mrr_total, 1, 0) OVER history AS forecast_delta,
        forecast_mrr_renewal - lag(forecast_mrr_renewal, 1, 0) OVER history AS renewal_delta,
        forecast_mrr_new_biz - lag(forecast_mrr_new_biz, 1, 0) OVER history AS new_biz_delta,
        forecast_mrr_expansion - lag(forecast_mrr_expansion, 1, 0) OVER history AS expansion_delta,
        forecast_delta - renewal_delta - new_biz_delta - expansion_delta AS residual_delta
    FROM scenario_forecast
    WINDOW history AS (PARTITION BY company_id, segment, scenario ORDER BY month)
), cleaned AS (
    SELECT
        company_id, month, segment, scenario, forecast_mrr_total,
        if(abs(COLUMNS('.*_delta')) < 1e-6, 0, COLUMNS('.*_delta')) AS "\0"
    FROM changes
)
SELECT
    * EXCLUDE (sizes),
    ['residual', 'renewal', 'new_biz', 'expansion'][list_position(sizes, list_max(sizes))] AS top_driver,
    list_max(sizes) / nullif(abs(forecast_delta), 0) AS top_driver_share
FROM (SELECT *, [0, abs(renewal_delta), abs(new_biz_delta), abs(expansion_delta)] AS sizes FROM cleaned)
