SELECT
    company_id, month, arr_bridge.segment,
    row_number() OVER (
        PARTITION BY company_id, month, arr_bridge.segment ORDER BY abs(arr_delta) DESC, customer_id
    )::INT AS mover_rank,
    customer_id, customer_name, arr_delta, bridge_category, health_score, slope_bucket
FROM arr_bridge
JOIN staged_customers USING (company_id, customer_id)
LEFT JOIN customer_health USING (company_id, customer_id, month)
WHERE scenario = 'base'
QUALIFY mover_rank <= 10
