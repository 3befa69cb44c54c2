WITH last_days AS (
    SELECT company_id, snapshot_month AS month, max(snapshot_date) AS snapshot_date FROM staged_deals GROUP BY ALL
), still_open AS (
    SELECT company_id, snapshot_date, opportunity_id, opportunity_type AS kind, amount, expected_value
    FROM staged_deals
    LEFT JOIN (
        SELECT company_id, opportunity_id, snapshot_date, expected_value FROM deal_weighted_value WHERE scenario = 'base'
    ) AS valued USING (company_id, opportunity_id, snapshot_date)
    WHERE stage NOT IN ('closed won', 'closed lost')
), sums AS (
    SELECT
        company_id, month, opportunity_type, snapshot_date,
        count(opportunity_id) AS open_deals, sum(amount) AS plain, sum(expected_value) AS weighted
    FROM (
        SELECT *, 'All' AS opportunity_type FROM last_days LEFT JOIN still_open USING (company_id, snapshot_date)
        UNION ALL
        SELECT *, coalesce(kind, 'unknown') FROM last_days JOIN still_open USING (company_id, snapshot_date)
    )
    GROUP BY ALL
), earned AS (
    SELECT company_id, month, 12 * sum(mrr) AS yearly FROM revenue_actuals GROUP BY ALL
)
SELECT
    company_id, month, opportunity_type, snapshot_date, open_deals,
    if(abs(plain) >= 1e-6, plain, 0) AS open_amount,
    if(abs(weighted) >= 1e-6, weighted, 0) AS weighted_amount,
    if(abs(yearly) >= 1e-6, yearly, 0) AS arr,
    if(arr > 0, open_amount / arr, NULL) AS coverage_ratio,
    if(arr > 0, weighted_amount / arr, NULL) AS weighted_coverage_ratio
FROM sums LEFT JOIN earned USING (company_id, month)
