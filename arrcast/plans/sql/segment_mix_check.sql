WITH compared AS (
    SELECT
        company_id, segment AS actual, unnest(['enterprise', 'large', 'medium', 'smb']) AS wanted,
        unnest([0.05, 0.10, 0.25, 0.60])::DOUBLE AS target_share
    FROM staged_customers
)
SELECT
    company_id, wanted AS segment, count(*) FILTER (actual = wanted) AS n_customers, n_customers / count(*) AS share,
    target_share, round(abs(share - target_share), 9) <= 0.08 AS passed
FROM compared
GROUP BY company_id, wanted, target_share
