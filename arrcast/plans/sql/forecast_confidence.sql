WITH amounts AS (
    SELECT company_id, month, segment, scenario, customer_id, sum(forecast_mrr) AS amount
    FROM (SELECT * FROM renewal_forecast UNION ALL BY NAME SELECT * FROM expansion_forecast)
    GROUP BY ALL
), exposure AS (
    SELECT
        company_id, month, amounts.segment, scenario, sum(amount) AS everyone, list_sum(max(amount, 5)) AS largest,
        sum(amount) FILTER (health_score <= 4) AS unhealthy
    FROM amounts LEFT JOIN customer_health USING (company_id, customer_id, month)
    GROUP BY ALL
), shares AS (
    SELECT
        company_id, month, segment, scenario,
        if(forecast_mrr_total < 1e-6, 0, least(1, coalesce(unhealthy, 0) / forecast_mrr_total)) AS low_health_share,
        if(forecast_mrr_total < 1e-6, 0, least(1, forecast_mrr_new_biz / forecast_mrr_total)) AS new_biz_share,
        if(coalesce(everyone, 0) < 1e-6, 0, least(1, largest / everyone)) AS top5_share
    FROM scenario_forecast LEFT JOIN exposure USING (company_id, month, segment, scenario)
)
SELECT
    company_id, month, segment, scenario,
    round(100 * (1 - 0.40 * low_health_share - 0.35 * new_biz_share - 0.25 * top5_share))::BIGINT AS confidence_score,
    low_health_share, new_biz_share, top5_share
FROM shares
