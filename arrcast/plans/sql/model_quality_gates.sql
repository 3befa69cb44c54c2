SELECT *, bool_or(model_passed) OVER (PARTITION BY dataset) AS dataset_passed
FROM (
    SELECT DISTINCT ON (dataset, model_name)
        dataset, model_name, cutoff_month, brier, logloss,
        if(dataset = 'renewals', brier <= 0.25 AND logloss <= 0.75, brier <= 0.30 AND logloss <= 0.80) AS model_passed
    FROM classification_metrics
    WHERE segment = 'all'
    ORDER BY cutoff_month DESC
)
