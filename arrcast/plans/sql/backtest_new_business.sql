WITH known AS (
    SELECT DISTINCT ON (run_date, company_id, opportunity_id)
        run_date, company_id, opportunity_id, lower(segment) AS segment, replace(lower(stage), '_', ' ') AS stage,
        if(isfinite(amount), amount, NULL) AS amount, lower(opportunity_type) AS opportunity_type
    FROM opportunity_snapshots
    JOIN (SELECT DISTINCT snapshot_month AS run_date FROM staged_deals) ON epoch_us(loaded_at) < epoch_us(run_date)
    ORDER BY snapshot_date DESC, loaded_at DESC
), outcomes AS (
    SELECT DISTINCT ON (company_id, opportunity_id) company_id, opportunity_id, stage AS outcome, amount AS final_amount
    FROM staged_deals
    WHERE stage IS NOT NULL
    ORDER BY snapshot_date DESC
), valued AS (
    SELECT
        run_date, company_id, scenario, outcome, final_amount,
        amount / 12 * if(p_base IS NULL, 0, least(1, greatest(0, p_base + coalesce(stage_probability_adjustment, 0)))) AS mrr
    FROM (SELECT *, unnest((SELECT list(scenario) FROM scenario_config)) AS scenario FROM known)
    JOIN scenario_config USING (scenario)
    LEFT JOIN stage_probability_config USING (company_id, segment, stage)
    LEFT JOIN outcomes USING (company_id, opportunity_id)
    WHERE opportunity_type = 'new_biz' AND coalesce(stage, '') NOT IN ('closed won', 'closed lost')
), totals AS (
    SELECT
        run_date, company_id, scenario, count(*) AS n_deals,
        count(*) FILTER (outcome = 'closed won') AS n_won, count(*) FILTER (outcome = 'closed lost') AS n_lost,
        sum(mrr) AS expected, sum(mrr) FILTER (outcome IN ('closed won', 'closed lost')) AS decided,
        sum(final_amount / 12) FILTER (outcome = 'closed won') AS won
    FROM valued
    GROUP BY ALL
)
SELECT
    run_date, company_id, scenario, n_deals, n_won, n_lost,
    if(abs(expected) >= 1e-6, expected, 0) AS forecast_mrr,
    if(abs(decided) >= 1e-6, decided, 0) AS decided_forecast_mrr,
    if(abs(won) >= 1e-6, won, 0) AS won_mrr,
    if(decided_forecast_mrr > 0, won_mrr / decided_forecast_mrr, NULL) AS won_to_forecast_ratio
FROM totals
