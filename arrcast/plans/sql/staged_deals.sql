SELECT DISTINCT ON (company_id, opportunity_id, snapshot_date)
    company_id, opportunity_id, snapshot_date, customer_id, lower(segment) AS segment,
    replace(lower(stage), '_', ' ') AS stage, if(isfinite(amount), amount, NULL) AS amount,
    expected_close_date, lower(opportunity_type) AS opportunity_type,
    date_trunc('month', snapshot_date)::DATE AS snapshot_month,
    date_trunc('month', expected_close_date)::DATE AS expected_close_month
FROM opportunity_snapshots
ORDER BY loaded_at DESC
