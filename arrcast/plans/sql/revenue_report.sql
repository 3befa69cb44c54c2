WITH risks AS (
    SELECT month, count(*) FILTER (round(p_renew, 9) < 0.7) AS unlikely
    FROM portfolio_churn_risks
    WHERE segment_filter = 'All' AND "position" <= 10
    GROUP BY ALL
)
SELECT
    month, forecast_mrr, actual_mrr, growth_mom, confidence_score, largest_movement,
    coalesce(unlikely, 0) AS low_renewal_count,
    month IN (SELECT month FROM forecast_drift WHERE scenario = 'base' AND drift_flag) AS drifted,
    month IN (SELECT month FROM churn_watchlist) AS act_on_churn,
    portfolio_coverage.new_biz_coverage_ratio < 1 AS act_on_coverage,
    concentration_ratio_top5 > 0.5 AS act_on_concentration,
    confidence_score < 70 AS act_on_confidence
FROM forecast_timeseries
JOIN portfolio_waterfall USING (month, scenario, segment)
JOIN portfolio_coverage USING (month, scenario, segment)
JOIN portfolio_kpis USING (month, scenario)
LEFT JOIN risks USING (month)
WHERE scenario = 'base' AND segment = 'All'
