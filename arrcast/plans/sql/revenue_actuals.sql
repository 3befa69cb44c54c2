SELECT company_id, month, segment, if(abs(sum(mrr)) < 1e-6, 0, sum(mrr)) AS mrr
FROM customer_mrr JOIN staged_customers USING (company_id, customer_id)
GROUP BY ALL
