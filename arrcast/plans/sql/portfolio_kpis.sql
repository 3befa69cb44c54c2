WITH totals AS (
    SELECT
        month, scenario, 12 * sum(total_forecast_mrr) AS forecast_arr, 12 * sum(total_actual_mrr) AS actual_arr,
        avg(growth_mom) AS growth_mom
    FROM executive_summary
    GROUP BY ALL
), means AS (
    SELECT month, scenario, avg(confidence_score) AS confidence_score, avg(new_biz_coverage_ratio) AS new_biz_coverage_ratio
    FROM forecast_confidence JOIN forecast_coverage USING (company_id, month, segment, scenario)
    GROUP BY ALL
)
SELECT *, month = (SELECT max(month) FROM month_spine) AS is_latest FROM totals JOIN means USING (month, scenario)
