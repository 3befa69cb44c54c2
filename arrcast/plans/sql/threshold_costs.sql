WITH decisions AS (
    SELECT *, p_pred >= threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM baseline_scores)
), confusion AS (
    SELECT
        dataset, model_name, cutoff_month, threshold_pct, count(*) FILTER (flagged) AS predicted_positive,
        count(*) FILTER (flagged AND y_true = 1) AS tp, count(*) FILTER (flagged AND y_true = 0) AS fp,
        count(*) FILTER (NOT flagged AND y_true = 0) AS tn, count(*) FILTER (NOT flagged AND y_true = 1) AS fn
    FROM decisions
    GROUP BY ALL
)
SELECT
    *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
    fp / greatest(fp + tn, 1) AS fpr, fn / greatest(tp + fn, 1) AS fnr,
    if(dataset = 'renewals', 5 * fn + fp, 2 * fn + 3 * fp)::DOUBLE AS expected_cost
FROM confusion
