WITH parts AS (
    SELECT company_id, month, segment, scenario, forecast_mrr AS renewal FROM renewal_forecast
    UNION ALL BY NAME SELECT company_id, month, segment, scenario, forecast_mrr AS new_biz FROM new_business_forecast
    UNION ALL BY NAME SELECT company_id, month, segment, scenario, forecast_mrr AS expansion FROM expansion_forecast
), cells AS (
    SELECT
        company_id, month, segment, scenario,
        if(abs(sum(renewal)) >= 1e-6, sum(renewal), 0) AS forecast_mrr_renewal,
        if(abs(sum(new_biz)) >= 1e-6, sum(new_biz), 0) AS forecast_mrr_new_biz,
        if(abs(sum(expansion)) >= 1e-6, sum(expansion), 0) AS forecast_mrr_expansion,
        forecast_mrr_renewal + forecast_mrr_new_biz + forecast_mrr_expansion AS total
    FROM (SELECT *, unnest(['base', 'upside', 'downside']) AS scenario FROM segment_months)
    LEFT JOIN parts USING (company_id, month, segment, scenario)
    GROUP BY company_id, month, segment, scenario
)
SELECT cells.* EXCLUDE (total), if(abs(total) < 1e-6, 0, total) AS forecast_mrr_total, coalesce(mrr, 0) AS actual_mrr
FROM cells LEFT JOIN revenue_actuals USING (company_id, month, segment)
