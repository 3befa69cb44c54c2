WITH examples AS (
    SELECT
        'renewals' AS dataset, renewal_month AS month, company_id, customer_id::VARCHAR AS entity_id,
        coalesce(segment, 'unknown') AS segment, health_score::VARCHAR AS signal, renewed_flag AS y_true
    FROM renewal_features
    UNION ALL
    SELECT 'deals', snapshot_month, company_id, opportunity_id, coalesce(segment, 'unknown'), stage, closed_won_flag
    FROM deal_features
)
SELECT
    dataset, model_name, month AS cutoff_month, company_id, entity_id, segment, y_true,
    (coalesce(sum(y_true) OVER earlier, 0) + 1) / (count(*) OVER earlier + 2) AS p_pred
FROM (SELECT *, unnest(['logistic', 'boosted']) AS model_name FROM examples)
WINDOW earlier AS (
    PARTITION BY dataset, model_name, signal, if(model_name = 'boosted', [company_id, segment], NULL)
    ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY dense_rank() OVER (PARTITION BY dataset ORDER BY month DESC) <= 6
