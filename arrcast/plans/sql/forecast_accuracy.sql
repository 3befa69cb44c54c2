WITH shown AS (
    SELECT *, actual_mrr > 0 AND forecast_mrr = 0 AS backfilled, if(backfilled, actual_mrr, forecast_mrr) AS estimate
    FROM forecast_timeseries
    QUALIFY dense_rank() OVER (ORDER BY month DESC) <= 12
)
SELECT
    scenario, segment, count(*) AS n_months, count(*) FILTER (backfilled) AS backfilled_months,
    avg(abs(estimate - actual_mrr)) AS mae,
    100 * avg(abs(estimate - actual_mrr) / actual_mrr) FILTER (actual_mrr != 0) AS mape_pct
FROM shown
GROUP BY ALL
