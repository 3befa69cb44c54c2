WITH histories AS (
    SELECT
        company_id, opportunity_id, min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS snapshot_date,
        list(stage ORDER BY snapshot_date) AS stages
    FROM staged_deals
    GROUP BY ALL
)
SELECT
    company_id, opportunity_id, first_snapshot_date, snapshot_date AS last_snapshot_date, len(stages) AS n_snapshots,
    len([i FOR i IN range(1, len(stages)) IF stages[i] IS DISTINCT FROM stages[i + 1]]) AS stage_changes,
    stage, amount, expected_value
FROM histories
JOIN staged_deals USING (company_id, opportunity_id, snapshot_date)
LEFT JOIN (
    SELECT company_id, opportunity_id, snapshot_date, expected_value FROM deal_weighted_value WHERE scenario = 'base'
) USING (company_id, opportunity_id, snapshot_date)
