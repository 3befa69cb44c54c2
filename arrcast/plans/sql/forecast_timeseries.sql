WITH totals AS (
    SELECT
        month, scenario, coalesce(segment, 'All') AS segment,
        if(abs(sum(forecast_mrr_total)) < 1e-6, 0, sum(forecast_mrr_total)) AS forecast_mrr,
        if(abs(sum(actual_mrr)) < 1e-6, 0, sum(actual_mrr)) AS actual_mrr,
        sum(forecast_lower) AS forecast_lower, sum(forecast_upper) AS forecast_upper
    FROM forecast_intervals
    GROUP BY month, scenario, ROLLUP (segment)
)
SELECT *, forecast_mrr - actual_mrr AS error, 100 * abs(error) / nullif(actual_mrr, 0) AS ape_pct FROM totals
