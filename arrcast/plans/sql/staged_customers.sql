SELECT DISTINCT ON (company_id, customer_id)
    company_id, customer_id, customer_name, lower(segment) AS segment,
    if(lower(segment) IN ('enterprise', 'large'), 'enterprise_large', 'mid_smb') AS segment_group,
    region, industry, crm_health_input, created_date
FROM customers
ORDER BY loaded_at DESC
