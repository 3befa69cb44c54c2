SELECT
    company_id, customer_id, period_number, segment, valid_from, valid_to,
    count(month) AS n_months, if(abs(sum(mrr)) >= 1e-6, sum(mrr), 0) AS total_mrr
FROM segment_periods
LEFT JOIN mrr_by_segment_period USING (company_id, customer_id, period_number)
GROUP BY ALL
