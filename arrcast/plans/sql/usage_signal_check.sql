WITH spread AS (
    SELECT company_id, avg(usage_per_user) AS mean, stddev_samp(usage_per_user) / nullif(mean, 0) AS usage_cv
    FROM staged_usage
    WHERE usage_per_user IS NOT NULL
    GROUP BY company_id
), agreement AS (
    SELECT company_id, count(*) AS known, corr(typical, crm_health_input) AS correlation
    FROM (SELECT company_id, customer_id, avg(usage_per_user) AS typical FROM staged_usage GROUP BY ALL)
    JOIN staged_customers USING (company_id, customer_id)
    WHERE typical IS NOT NULL
    GROUP BY ALL
)
SELECT
    company_id, usage_cv, coalesce(known, 0) AS n_customers,
    if(known >= 10 AND isfinite(correlation), correlation, NULL) AS crm_usage_corr,
    (mean = 0 OR usage_cv < 0.15 OR n_customers >= 10 AND (crm_usage_corr BETWEEN 0.15 AND 0.75) IS NOT TRUE)
        IS NOT TRUE AS passed
FROM spread LEFT JOIN agreement USING (company_id)
