SELECT
    company_id, customer_id, month, mrr,
    coalesce(max(period_number) FILTER (epoch_us(valid_from) <= epoch_us(month)), 1) AS period_number
FROM customer_mrr
JOIN segment_periods USING (company_id, customer_id)
GROUP BY ALL
