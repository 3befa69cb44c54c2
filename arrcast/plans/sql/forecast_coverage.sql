WITH concentration AS (
    SELECT company_id, month, segment, list_sum(max(arr, 5)) / sum(arr) AS share
    FROM customer_mrr JOIN staged_customers USING (company_id, customer_id)
    GROUP BY ALL
    HAVING abs(sum(arr)) >= 1e-6
), cells AS (
    SELECT *, least(3, date_diff('month', month, (SELECT max(month) FROM month_spine))) AS ahead FROM scenario_forecast
)
SELECT
    company_id, month, segment, scenario,
    if(ahead * forecast_mrr_total = 0, 0, forecast_mrr_new_biz / forecast_mrr_total) AS new_biz_coverage_ratio,
    coalesce(renewing_arr / nullif(4 * ahead * forecast_mrr_total, 0), 0) AS renewal_coverage_ratio,
    coalesce(share, 0) AS concentration_ratio_top5,
    new_arr / nullif(ending_arr, 0) AS new_logo_share
FROM cells
JOIN arr_waterfall USING (company_id, month, segment, scenario)
LEFT JOIN arr_up_for_renewal USING (company_id, month, segment)
LEFT JOIN concentration USING (company_id, month, segment)
