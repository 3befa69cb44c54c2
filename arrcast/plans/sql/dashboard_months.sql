SELECT mart, month, (row_number() OVER (PARTITION BY mart ORDER BY month DESC))::INT AS position, count(*) AS row_count
FROM (
    SELECT 'executive_summary' AS mart, month FROM executive_summary
    UNION ALL SELECT 'forecast_intervals', month FROM forecast_intervals
    UNION ALL SELECT 'arr_waterfall', month FROM arr_waterfall
    UNION ALL SELECT 'churn_watchlist', month FROM churn_watchlist
    UNION ALL SELECT 'top_arr_movers', month FROM top_arr_movers
)
GROUP BY mart, month
