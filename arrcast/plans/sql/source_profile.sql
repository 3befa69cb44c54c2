WITH valued AS (
    SELECT *, quantity * unit_price * (1 - discount_pct) * if(billing_frequency = 'annual', 1, 12) AS arr
    FROM staged_lines LEFT JOIN staged_customers USING (company_id, customer_id)
)
SELECT
    company_id,
    (SELECT count(*) FROM staged_customers WHERE company_id = valued.company_id) AS n_customers,
    count(*) AS n_lines,
    (SELECT count(*) FROM staged_deals WHERE company_id = valued.company_id) AS n_snapshots,
    count(DISTINCT contract_id) AS n_contracts,
    count(DISTINCT contract_id) FILTER (status = 'cancelled') / n_contracts AS cancelled_contract_share,
    if(abs(sum(arr)) >= 1e-6, coalesce(sum(arr) FILTER (status = 'cancelled'), 0) / sum(arr), 0) AS cancelled_arr_share,
    avg(arr) FILTER (segment = 'enterprise') AS avg_arr_enterprise, avg(arr) FILTER (segment = 'large') AS avg_arr_large,
    avg(arr) FILTER (segment = 'medium') AS avg_arr_medium, avg(arr) FILTER (segment = 'smb') AS avg_arr_smb
FROM valued
GROUP BY company_id
