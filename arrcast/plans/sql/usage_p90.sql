SELECT company_id, month, count(usage_per_user) AS n_values, quantile_cont(usage_per_user, 0.9) AS p90_usage_per_user
FROM usage_trend
GROUP BY ALL
