SELECT
    company_id, customer_id, month, usage_per_user,
    lag(month, 2) OVER history AS compared_month, lag(usage_per_user, 2) OVER history AS compared_usage_per_user
FROM usage_trend
WINDOW history AS (PARTITION BY company_id, customer_id ORDER BY month)
QUALIFY month = max(month) OVER (PARTITION BY company_id, customer_id) AND slope_bucket = 'declining'
