SELECT
    company_id, customer_id, (row_number() OVER history)::INTEGER AS period_number, segment,
    loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM (
    SELECT *, lag(segment) OVER (PARTITION BY company_id, customer_id ORDER BY loaded_at) AS earlier
    FROM (SELECT DISTINCT company_id, customer_id, loaded_at, lower(segment) AS segment FROM customers)
)
WHERE segment IS DISTINCT FROM earlier
WINDOW history AS (PARTITION BY company_id, customer_id ORDER BY loaded_at)
