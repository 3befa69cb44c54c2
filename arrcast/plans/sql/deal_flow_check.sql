WITH placed AS (
    SELECT *, list_position(['prospecting', 'discovery', 'proposal', 'negotiation', 'closed won', 'closed lost'], stage) AS step
    FROM staged_deals
), histories AS (
    SELECT
        company_id, opportunity_id, last(stage ORDER BY snapshot_date) FILTER (stage IS NOT NULL) AS outcome,
        list(step ORDER BY snapshot_date) AS steps
    FROM placed
    GROUP BY ALL
)
SELECT
    company_id, count(*) AS n_deals, count(*) FILTER (outcome IN ('closed won', 'closed lost')) AS n_closed,
    count(*) FILTER (outcome = 'closed won') AS n_won, n_won / nullif(n_closed, 0) AS close_rate,
    count(*) FILTER (setbacks > 0) AS n_regressed, n_regressed / n_deals AS regression_share,
    (close_rate BETWEEN 0.15 AND 0.45 AND regression_share >= 0.05) IS TRUE AS passed
FROM (SELECT *, len([i FOR i IN range(1, len(steps)) IF steps[i + 1] < steps[i]]) AS setbacks FROM histories)
GROUP BY company_id
