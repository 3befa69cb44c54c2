WITH settings AS (
    SELECT
        'segment_config' AS table_name, count(*) OVER (PARTITION BY company_id, segment) AS copies,
        company_id || segment || segment_group IS NULL OR renewal_baseline_p + renewal_upside_add + renewal_downside_sub
            + expansion_growing_uplift_pct + expansion_flat_uplift_pct + expansion_declining_uplift_pct IS NULL AS gap,
        segment, segment_group, NULL AS stage, NULL AS scenario,
        renewal_baseline_p AS a, renewal_upside_add AS b, renewal_downside_sub AS c, NULL AS d, NULL AS weights
    FROM segment_config
    UNION ALL
    SELECT
        'stage_probability_config', count(*) OVER (PARTITION BY company_id, segment, stage),
        company_id || segment || stage IS NULL OR p_base + p_upside + p_downside IS NULL,
        segment, NULL, stage, NULL, p_base, p_upside, p_downside, NULL, NULL
    FROM stage_probability_config
    UNION ALL
    SELECT
        'slippage_config', count(*) OVER (PARTITION BY company_id, segment_group, stage),
        company_id || segment_group || stage IS NULL OR slippage_months IS NULL,
        NULL, segment_group, stage, NULL, NULL, NULL, NULL, NULL, NULL
    FROM slippage_config
    UNION ALL
    SELECT
        'health_weights_config', count(*) OVER (PARTITION BY company_id, segment_group),
        company_id || segment_group IS NULL OR weight_crm + weight_usage + weight_trend + default_crm_if_null IS NULL,
        NULL, segment_group, NULL, NULL, weight_crm, weight_usage, weight_trend, default_crm_if_null,
        weight_crm + weight_usage + weight_trend
    FROM health_weights_config
    UNION ALL
    SELECT
        'scenario_config', count(*) OVER (PARTITION BY scenario), scenario IS NULL,
        NULL, NULL, NULL, scenario, NULL, NULL, NULL, NULL, NULL
    FROM scenario_config
), faults AS (
    SELECT table_name, 'missing' AS rule, 1 AS found FROM settings WHERE gap
    UNION ALL SELECT table_name, 'repeated', 1 FROM settings WHERE copies > 1
    UNION ALL SELECT table_name, 'unknown', 1 FROM settings
        WHERE segment NOT IN ('enterprise', 'large', 'medium', 'smb')
            OR segment_group NOT IN ('enterprise_large', 'mid_smb')
            OR stage NOT IN ('prospecting', 'discovery', 'proposal', 'negotiation', 'closed won', 'closed lost')
            OR scenario NOT IN ('base', 'upside', 'downside')
    UNION ALL SELECT table_name, 'range', 1 FROM settings
        WHERE least(a, b, c, d) < 0 OR greatest(a, b, c, d) > 1 OR abs(weights - 1) > 1e-6
), tests AS (
    SELECT table_name, unnest(['missing', 'repeated', 'unknown', 'range']) AS rule
    FROM (
        SELECT unnest([
            'segment_config', 'stage_probability_config', 'slippage_config', 'health_weights_config', 'scenario_config'
        ]) AS table_name
    )
)
SELECT table_name, rule, count(found) AS failures, count(found) = 0 AS passed
FROM tests LEFT JOIN faults USING (table_name, rule)
GROUP BY table_name, rule
