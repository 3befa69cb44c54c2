WITH delivered AS (
    SELECT
        'customers' AS table_name, company_id, [customer_id::VARCHAR] AS parts, loaded_at,
        to_json((customer_name, segment, region, industry, crm_health_input, created_date)) AS content
    FROM customers
    UNION ALL
    SELECT 'products', company_id, [product_id], loaded_at, to_json((product_family, is_recurring, default_term_months))
    FROM products
    UNION ALL
    SELECT
        'subscription_line_items', company_id, [contract_id, customer_id::VARCHAR, product_id], loaded_at,
        to_json((contract_start_date, contract_end_date, billing_frequency, quantity, unit_price, discount_pct, status))
    FROM subscription_line_items
    UNION ALL
    SELECT
        'opportunity_snapshots', company_id, [snapshot_date::VARCHAR, opportunity_id], loaded_at,
        to_json((customer_id, segment, stage, amount, expected_close_date, opportunity_type))
    FROM opportunity_snapshots
    UNION ALL
    SELECT
        'usage_monthly', company_id, [month::VARCHAR, customer_id::VARCHAR, feature_key], loaded_at,
        to_json((usage_count, active_users))
    FROM usage_monthly
)
SELECT
    table_name, company_id, array_to_string(parts, '|') AS key_text, count(*) AS row_count,
    count(DISTINCT loaded_at) AS version_count, count(DISTINCT content) > 1 AS conflicting
FROM delivered
GROUP BY table_name, company_id, parts
HAVING count(*) > 1
