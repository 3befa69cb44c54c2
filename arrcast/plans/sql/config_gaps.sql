SELECT *, count(*) AS affected_rows
FROM (
    SELECT 'segment_config' AS config_table, company_id, segment AS segment_key, '' AS stage
    FROM staged_customers ANTI JOIN segment_config USING (company_id, segment)
    UNION ALL
    SELECT 'health_weights_config', company_id, segment_group, ''
    FROM staged_customers ANTI JOIN health_weights_config USING (company_id, segment_group)
    UNION ALL
    SELECT 'slippage_config', company_id, segment_group, stage
    FROM deal_slippage ANTI JOIN slippage_config USING (company_id, segment_group, stage)
    UNION ALL
    SELECT 'stage_probability_config', company_id, segment, stage
    FROM staged_deals ANTI JOIN stage_probability_config USING (company_id, segment, stage)
)
WHERE segment_key IS NOT NULL AND stage IS NOT NULL
GROUP BY ALL
