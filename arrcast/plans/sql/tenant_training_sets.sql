WITH live AS (
    SELECT company_id, customer_id, month
    FROM line_months
    WHERE status IN ('active', 'non_renewing')
    GROUP BY ALL
    HAVING sum(mrr) > 1e-6
)
SELECT
    company_id, customer_id, renewal_month, month AS as_of_month, segment, segment_group, slope_bucket,
    coalesce(mrr, 0) AS mrr_pre_renewal, health_score, usage_per_user, trailing_usage_per_user, 1 AS months_to_renewal,
    (EXISTS (
        SELECT 1 FROM live
        WHERE live.company_id = contract_ends.company_id AND live.customer_id = contract_ends.customer_id
            AND date_diff('month', renewal_month, live.month) BETWEEN 0 AND 2
    ))::INT AS label_renewed
FROM contract_ends
LEFT JOIN customer_mrr USING (company_id, customer_id, month)
LEFT JOIN customer_health USING (company_id, customer_id, month)
