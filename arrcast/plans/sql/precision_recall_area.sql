WITH placed AS (
    SELECT
        *, sum(y_true) OVER descending / nullif(sum(y_true) OVER (PARTITION BY dataset, model_name, company_id), 0) AS recall,
        avg(y_true) OVER descending AS hit_rate,
        (rank() OVER descending + count(*) OVER descending) / 2 AS mid_rank
    FROM baseline_scores
    WINDOW descending AS (PARTITION BY dataset, model_name, company_id ORDER BY p_pred DESC)
), strips AS (
    SELECT *, (recall - lag(recall, 1, 0) OVER curve) * (hit_rate + lag(hit_rate, 1, 1) OVER curve) / 2 AS area
    FROM placed
    WINDOW curve AS (PARTITION BY dataset, model_name, company_id ORDER BY p_pred DESC)
)
SELECT
    dataset, model_name, company_id, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive, sum(area) AS pr_auc,
    coalesce((avg(mid_rank) FILTER (y_true = 0) - (sum(1 - y_true) + 1) / 2) / nullif(sum(y_true), 0), 0.5) AS roc_auc
FROM strips
GROUP BY ALL
