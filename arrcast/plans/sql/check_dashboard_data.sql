WITH months AS (
    SELECT month, sum(ending_arr) AS closing
    FROM arr_waterfall
    WHERE scenario = 'base'
    GROUP BY month
    HAVING sum(starting_arr) > 0 OR closing > 0
)
SELECT 'waterfall' AS check_name, count(*) AS n, coalesce(sum(closing), 0) AS amount, amount >= 1e6 AS passed FROM months
UNION ALL
SELECT 'recent_waterfall', count(*), coalesce(sum(closing), 0), count(*) > 0
FROM (SELECT * FROM months ORDER BY month DESC LIMIT 6)
UNION ALL
SELECT 'forecast', count(*) FILTER (actual_mrr > 0) AS n, coalesce(sum(actual_mrr), 0), n > 0
FROM scenario_forecast WHERE scenario = 'base'
UNION ALL
SELECT 'summary', count(*), coalesce(sum(total_forecast_mrr), 0) AS amount, (amount != 0 OR sum(total_actual_mrr) != 0) IS TRUE
FROM executive_summary WHERE scenario = 'base'
