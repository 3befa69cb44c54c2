WITH newest AS (
    SELECT DISTINCT ON (company_id, date_trunc('month', raw.month), customer_id, lower(raw.feature_key))
        company_id, date_trunc('month', raw.month)::DATE AS month, customer_id, lower(raw.feature_key) AS feature_key,
        if(isfinite(usage_count), usage_count, NULL) AS usage_count, active_users
    FROM usage_monthly AS raw
    ORDER BY loaded_at DESC, raw.month DESC, raw.feature_key DESC
)
SELECT *, usage_count / nullif(active_users, 0) AS usage_per_user FROM newest
