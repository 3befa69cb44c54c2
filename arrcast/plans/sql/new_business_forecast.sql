WITH last_seen AS (
    SELECT DISTINCT ON (company_id, opportunity_id) company_id, opportunity_id, snapshot_date, customer_id
    FROM staged_deals
    ORDER BY snapshot_date DESC
)
SELECT
    company_id, opportunity_id, scenario, expected_start_month AS month, customer_id, segment, p_close,
    expected_value / 12 AS forecast_mrr
FROM last_seen
JOIN deal_weighted_value USING (company_id, opportunity_id, snapshot_date)
JOIN deal_slippage USING (company_id, opportunity_id, snapshot_date)
WHERE opportunity_type = 'new_biz'
