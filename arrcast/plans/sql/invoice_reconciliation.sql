WITH newest AS (
    SELECT DISTINCT ON (company_id, month, customer_id) * FROM payments_monthly ORDER BY loaded_at DESC
), billing AS (
    SELECT
        company_id, customer_id, date_trunc('month', month)::DATE AS month,
        sum(if(isfinite(amount_invoiced), amount_invoiced, 0)) AS billed,
        sum(if(isfinite(amount_collected), amount_collected, 0)) AS paid
    FROM newest
    GROUP BY ALL
), totals AS (
    SELECT
        company_id, month, coalesce(sum(mrr), 0) AS contracted_mrr, sum(billed) AS invoiced, sum(paid) AS collected,
        count(*) FILTER (mrr > 0 AND billed IS NULL) AS unbilled_customers,
        count(*) FILTER (mrr IS NULL) AS uncontracted_customers
    FROM billing FULL JOIN customer_mrr USING (company_id, customer_id, month)
    GROUP BY ALL
    HAVING count(billed) > 0
)
SELECT
    company_id, month, contracted_mrr, invoiced, collected, invoiced - contracted_mrr AS gap,
    sum(invoiced - contracted_mrr) OVER (PARTITION BY company_id ORDER BY month) AS cumulative_gap,
    unbilled_customers, uncontracted_customers
FROM totals
