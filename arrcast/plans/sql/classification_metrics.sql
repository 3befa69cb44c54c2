WITH members AS (
    SELECT * REPLACE ('all' AS segment) FROM baseline_scores
    UNION ALL
    SELECT * FROM baseline_scores WHERE segment != 'all'
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM (SELECT *, least(greatest(p_pred, 1e-7), 1 - 1e-7) AS p FROM members)
    WINDOW ascending AS (PARTITION BY dataset, model_name, cutoff_month, segment ORDER BY p)
)
SELECT
    dataset, model_name, cutoff_month, segment, count(*) AS n_rows,
    coalesce((avg(mid_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / nullif(sum(1 - y_true), 0), 0) AS auc,
    avg((p - y_true) ** 2) AS brier, -avg(ln(if(y_true = 1, p, 1 - p))) AS logloss,
    avg(((p >= 0.5) = (y_true = 1))::INT) AS accuracy
FROM ranked
GROUP BY ALL
HAVING segment = 'all' OR count(*) >= 2
