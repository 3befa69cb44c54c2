SELECT
    company_id, month, segment, earlier.mrr AS mrr_before, later.mrr AS mrr_after,
    CASE
        WHEN earlier.mrr IS NULL THEN 'inserted'
        WHEN later.mrr IS NULL THEN 'deleted'
        ELSE if(abs(earlier.mrr - later.mrr) > 0.001, 'updated', 'unchanged')
    END AS change_type
FROM revenue_actuals_as_of_restatement_cutoff AS earlier
FULL JOIN revenue_actuals AS later USING (company_id, month, segment)
