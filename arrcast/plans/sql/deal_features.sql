SELECT DISTINCT ON (company_id, opportunity_id, snapshot_month)
    company_id, opportunity_id, snapshot_month, segment, stage, amount, expected_close_month, opportunity_type,
    date_diff('month', min(snapshot_month) OVER (PARTITION BY company_id, opportunity_id), snapshot_month)::INT
        AS deal_age_months,
    (EXISTS (
        SELECT 1 FROM staged_deals AS later
        WHERE later.company_id = seen.company_id AND later.opportunity_id = seen.opportunity_id
            AND later.snapshot_month > seen.snapshot_month AND later.stage = 'closed won'
    ))::INT AS closed_won_flag
FROM staged_deals AS seen
ORDER BY snapshot_date DESC
