WITH findings AS (
    SELECT 'staged_customers' AS table_name, company_id, unnest(map_entries(MAP {
        'customer_name missing': customer_name IS NULL,
        'created_date missing': created_date IS NULL,
        'segment unknown': segment NOT IN ('enterprise', 'large', 'medium', 'smb'),
        'crm_health_input range': crm_health_input < 1 OR crm_health_input > 10
    })) AS finding
    FROM staged_customers
    UNION ALL
    SELECT 'staged_lines', company_id, unnest(map_entries(MAP {
        'contract_start_date missing': contract_start_date IS NULL,
        'contract_end_date missing': contract_end_date IS NULL,
        'billing_frequency missing': billing_frequency IS NULL,
        'quantity missing': quantity IS NULL,
        'unit_price missing': unit_price IS NULL,
        'status missing': status IS NULL,
        'billing_frequency unknown': billing_frequency NOT IN ('monthly', 'annual'),
        'status unknown': status NOT IN ('active', 'non_renewing', 'cancelled'),
        'discount_pct range': discount_pct < 0 OR discount_pct > 1,
        'quantity range': quantity < 0,
        'unit_price range': unit_price < 0,
        'contract_end_date range': contract_end_date < contract_start_date
    }))
    FROM staged_lines
    UNION ALL
    SELECT 'staged_deals', company_id, unnest(map_entries(MAP {
        'stage missing': stage IS NULL,
        'amount missing': amount IS NULL,
        'opportunity_type missing': opportunity_type IS NULL,
        'segment unknown': segment NOT IN ('enterprise', 'large', 'medium', 'smb'),
        'stage unknown': stage NOT IN ('prospecting', 'discovery', 'proposal', 'negotiation', 'closed won', 'closed lost'),
        'opportunity_type unknown': opportunity_type NOT IN ('new_biz', 'expansion', 'renewal'),
        'amount range': amount < 0 OR amount > 999999999
    }))
    FROM staged_deals
    UNION ALL
    SELECT 'staged_usage', company_id, unnest(map_entries(MAP {
        'usage_count missing': usage_count IS NULL,
        'feature_key unknown': feature_key NOT IN ('feature_a', 'feature_b', 'feature_c')
    }))
    FROM staged_usage
)
SELECT
    table_name, split_part(finding.key, ' ', 1) AS column_name, split_part(finding.key, ' ', 2) AS rule,
    company_id, count(*) AS failures
FROM findings
WHERE finding.value
GROUP BY ALL
