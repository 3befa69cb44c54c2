SELECT relation, company_id, missing_id, count(*) AS row_count
FROM (
    SELECT relation, company_id, customer_id::VARCHAR AS missing_id
    FROM (
        SELECT 'line_customer' AS relation, company_id, customer_id FROM staged_lines
        UNION ALL SELECT 'deal_customer', company_id, customer_id FROM staged_deals WHERE customer_id IS NOT NULL
        UNION ALL SELECT 'usage_customer', company_id, customer_id FROM staged_usage
    )
    ANTI JOIN staged_customers USING (company_id, customer_id)
    UNION ALL
    SELECT 'line_product', company_id, product_id FROM staged_lines ANTI JOIN staged_products USING (company_id, product_id)
)
GROUP BY ALL
