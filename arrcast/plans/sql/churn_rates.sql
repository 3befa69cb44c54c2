WITH starting AS (
    SELECT company_id, customer_id, (month + to_months(1))::DATE AS month, mrr AS was FROM customer_mrr WHERE mrr > 0
), compared AS (
    SELECT company_id, month, segment, was, if(mrr > 0, mrr, 0) AS became
    FROM starting
    JOIN staged_customers USING (company_id, customer_id)
    JOIN closing_months USING (company_id)
    LEFT JOIN customer_mrr USING (company_id, customer_id, month)
    WHERE month <= closing_month
)
SELECT
    company_id, month, segment, count(*) AS starting_customers, count(*) FILTER (became = 0) AS lost_customers,
    sum(was) AS starting_mrr,
    sum(if(became < was, was - became, 0)) AS lost_mrr,
    sum(if(became > was, became - was, 0)) AS expansion_mrr,
    lost_mrr / starting_mrr AS gross_churn_rate,
    (lost_mrr - expansion_mrr) / starting_mrr AS net_churn_rate,
    lost_customers / starting_customers AS logo_churn_rate
FROM compared
GROUP BY company_id, month, segment
