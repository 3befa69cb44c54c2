SELECT
    company_id, customer_id, month, segment, segment_group, crm_health_input,
    usage_per_user, trailing_usage_per_user, slope_bucket,
    least(1, greatest(0,
        coalesce(crm_health_input / 10, default_crm_if_null) * weight_crm
        + least(1, coalesce(usage_per_user / nullif(p90_usage_per_user, 0), 1)) * weight_usage
        + MAP {'declining': 0.2, 'flat': 0.5, 'growing': 0.8}[slope_bucket] * weight_trend
    )) AS health_raw,
    (1 + floor(round(9 * health_raw, 9)))::INT AS health_score
FROM usage_trend
JOIN usage_p90 USING (company_id, month)
JOIN staged_customers USING (company_id, customer_id)
JOIN health_weights_config USING (company_id, segment_group)
