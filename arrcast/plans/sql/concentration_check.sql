WITH closing AS (
    SELECT company_id, customer_id, month, 12 * sum(mrr) AS arr
    FROM line_months
    JOIN staged_lines USING (company_id, contract_id, customer_id, product_id)
    JOIN closing_months USING (company_id)
    WHERE month = closing_month AND line_months.status = 'active' AND contract_start_date <= month
    GROUP BY ALL
), scoped AS (
    SELECT 'overall' AS scope, * FROM closing
    UNION ALL
    SELECT segment_group, closing.*
    FROM closing JOIN staged_customers USING (company_id, customer_id)
    WHERE segment_group = 'enterprise_large'
)
SELECT
    company_id, scope, month, count(*) AS n_customers, sum(arr) AS total_arr,
    list_sum(max(arr, 5)) / total_arr AS top5_share,
    if(scope = 'overall', round(top5_share, 9) BETWEEN 0.2 AND 0.7, round(top5_share, 9) >= 0.3) AS passed
FROM scoped
GROUP BY company_id, scope, month
HAVING total_arr > 1e-6 AND (scope = 'overall' OR n_customers >= 5)
