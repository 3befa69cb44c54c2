SELECT
    dataset, model_name, segment, cutoff_month, auc, brier, logloss, model_name = preferred_model AS is_champion,
    selection_reason, if(dataset = 'renewals', avg(brier) OVER (PARTITION BY dataset) <= 0.25, NULL) AS calibration_good
FROM (SELECT * FROM classification_metrics QUALIFY cutoff_month = max(cutoff_month) OVER (PARTITION BY dataset))
JOIN select_champion USING (dataset)
