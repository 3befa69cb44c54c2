SELECT company_id, customer_id, month, round(12 * sum(mrr), 6) / 12 AS mrr, round(12 * sum(mrr), 6) AS arr
FROM line_months
GROUP BY ALL
