SELECT company_id, customer_id, min(start_month) AS cohort_month, segment
FROM staged_lines JOIN staged_customers USING (company_id, customer_id)
GROUP BY ALL
HAVING cohort_month IS NOT NULL
