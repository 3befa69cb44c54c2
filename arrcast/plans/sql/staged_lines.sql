SELECT DISTINCT ON (company_id, contract_id, customer_id, product_id)
    company_id, contract_id, customer_id, product_id, contract_start_date, contract_end_date,
    lower(billing_frequency) AS billing_frequency, quantity,
    if(isfinite(unit_price), unit_price, NULL) AS unit_price,
    if(isfinite(discount_pct), discount_pct, 0) AS discount_pct,
    lower(status) AS status,
    date_trunc('month', contract_start_date)::DATE AS start_month,
    date_trunc('month', contract_end_date)::DATE AS end_month
FROM subscription_line_items
ORDER BY loaded_at DESC
