WITH bounds AS (
    SELECT
        least((SELECT min(start_month) FROM staged_lines), (SELECT min(snapshot_month) FROM staged_deals)) AS opening,
        greatest((SELECT max(end_month) FROM staged_lines), (SELECT max(snapshot_month) FROM staged_deals)) AS closing,
        unnest(range(120))::INT AS step
)
SELECT (opening + to_months(step))::DATE AS month
FROM bounds
WHERE opening + to_months(step) <= closing + to_months(6)
