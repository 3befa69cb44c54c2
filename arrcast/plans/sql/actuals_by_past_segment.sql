SELECT company_id, month, segment, if(abs(sum(mrr)) >= 1e-6, sum(mrr), 0) AS mrr
FROM mrr_by_segment_period
JOIN segment_periods USING (company_id, customer_id, period_number)
GROUP BY ALL
