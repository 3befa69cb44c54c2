WITH starts AS (
    SELECT company_id, customer_id, min(start_month) AS started FROM staged_lines GROUP BY ALL
), renewed AS (
    SELECT company_id, customer_id, (month - to_months(1))::DATE AS renewal_month, 1 AS flag FROM customer_mrr WHERE mrr > 0
)
SELECT
    company_id, customer_id, renewal_month, staged_customers.segment, staged_customers.segment_group,
    coalesce(mrr, 0) AS mrr_pre_renewal, 0 AS months_to_renewal, health_score, slope_bucket, trailing_usage_per_user,
    date_diff('month', started, renewal_month)::INT AS tenure_months, coalesce(flag, 0) AS renewed_flag
FROM contract_ends
JOIN starts USING (company_id, customer_id)
LEFT JOIN staged_customers USING (company_id, customer_id)
LEFT JOIN customer_mrr USING (company_id, customer_id, month)
LEFT JOIN customer_health USING (company_id, customer_id, month)
LEFT JOIN renewed USING (company_id, customer_id, renewal_month)
WHERE renewal_month < (SELECT max(month) FROM customer_mrr)
