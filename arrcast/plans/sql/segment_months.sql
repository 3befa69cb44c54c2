SELECT company_id, unnest((SELECT list(month) FROM month_spine)) AS month, segment
FROM (SELECT DISTINCT company_id, segment FROM staged_customers)
