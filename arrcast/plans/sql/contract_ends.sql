SELECT DISTINCT company_id, customer_id, end_month AS renewal_month, (end_month - to_months(1))::DATE AS month
FROM staged_lines
WHERE end_month IS NOT NULL
