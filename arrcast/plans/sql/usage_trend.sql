WITH totals AS (
    SELECT
        company_id, customer_id, month, sum(usage_count) AS usage_total,
        sum(active_users)::BIGINT AS active_users_total,
        sum(usage_count) / nullif(sum(active_users), 0) AS usage_per_user
    FROM staged_usage
    GROUP BY ALL
)
SELECT
    *, avg(usage_per_user) OVER (history ROWS 2 PRECEDING) AS trailing_usage_per_user,
    CASE
        WHEN usage_per_user >= lag(usage_per_user, 2) OVER history * 1.05 THEN 'growing'
        WHEN usage_per_user <= lag(usage_per_user, 2) OVER history * 0.95 THEN 'declining'
        ELSE 'flat'
    END AS slope_bucket
FROM totals
WINDOW history AS (PARTITION BY company_id, customer_id ORDER BY month)
