WITH active AS (
    SELECT company_id, customer_id, month, sum(mrr) AS mrr
    FROM line_months JOIN staged_lines USING (company_id, contract_id, customer_id, product_id)
    WHERE line_months.status = 'active' AND contract_start_date <= month
    GROUP BY ALL
), dense AS (
    SELECT company_id, customer_id, month, if(abs(mrr) >= 1e-6, mrr, 0) AS amount
    FROM (SELECT DISTINCT company_id, customer_id FROM active)
    JOIN (SELECT DISTINCT company_id, month FROM active) USING (company_id)
    LEFT JOIN active USING (company_id, customer_id, month)
), outcomes AS (
    SELECT company_id, customer_id, count(*) AS n_months, bool_or(lapses) AS lapsed
    FROM (
        SELECT *, amount > 0 AND lead(amount, 1) OVER history = 0 AND lead(amount, 2) OVER history = 0 AS lapses
        FROM dense
        WINDOW history AS (PARTITION BY company_id, customer_id ORDER BY month)
    )
    GROUP BY ALL
    HAVING sum(amount) > 1e-6
)
SELECT
    company_id, segment, n_months, count(*) AS at_risk, count(*) FILTER (lapsed) AS churned,
    churned / at_risk * 12 / greatest(1, n_months / 12) AS annualized_rate,
    round(annualized_rate / target, 9) BETWEEN 0.45 AND 1.55 AS passed
FROM outcomes
JOIN staged_customers USING (company_id, customer_id)
JOIN (VALUES ('enterprise', 0.03), ('large', 0.06), ('medium', 0.10), ('smb', 0.18)) AS targets (segment, target) USING (segment)
GROUP BY company_id, segment, n_months, target
