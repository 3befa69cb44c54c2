SELECT *, failures = 0 AS passed
FROM (
    SELECT 'forecast' AS test_name, count(*) AS failures FROM scenario_forecast WHERE forecast_mrr_total < 0
    UNION ALL SELECT 'bookings', count(*) FROM customer_bookings WHERE bookings_arr < 0
    UNION ALL SELECT 'recognized', count(*) FROM bookings_vs_revenue WHERE least(bookings_arr, recognized_arr) < 0
    UNION ALL SELECT 'decomposition', count(*) FROM arr_price_quantity WHERE qty_total < 0 OR mrr <= -1e-6
    UNION ALL SELECT 'watchlist', count(*) FROM churn_watchlist WHERE current_arr < 0
    UNION ALL SELECT 'coverage', count(*) FROM forecast_coverage
        WHERE least(new_biz_coverage_ratio, renewal_coverage_ratio, concentration_ratio_top5) < 0
    UNION ALL SELECT 'arr_balance', count(*) FROM reconciliation_checks WHERE NOT arr_ok
    UNION ALL SELECT 'forecast_balance', count(*) FROM reconciliation_checks WHERE NOT forecast_ok
    UNION ALL SELECT 'residual', count(prior_avg_price) FROM arr_price_quantity
        WHERE abs(mrr_delta) > 0.01 AND abs(residual) > 0.02 * (abs(mrr_delta) + 1)
    UNION ALL SELECT 'forecast_scenarios', count(*)
        FROM (SELECT 1 FROM scenario_forecast GROUP BY company_id, month, segment HAVING count(DISTINCT scenario) != 3)
    UNION ALL SELECT 'coverage_scenarios', count(*)
        FROM (SELECT 1 FROM forecast_coverage GROUP BY company_id, month, segment HAVING count(DISTINCT scenario) != 3)
    UNION ALL SELECT 'p_renew', count(*) FROM renewal_forecast WHERE p_renew NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'mover_rank', count(*) FROM top_arr_movers WHERE mover_rank NOT BETWEEN 1 AND 10
    UNION ALL SELECT 'leakage', count(*) FROM renewal_features WHERE renewal_month >= (SELECT max(month) FROM line_months)
)
