SELECT
    company_id, customer_id, month, scenario, segment, slope_bucket,
    greatest(-0.02, coalesce(expansion_adjustment, 0) + MAP {
        'growing': expansion_growing_uplift_pct,
        'flat': expansion_flat_uplift_pct,
        'declining': expansion_declining_uplift_pct
    }[slope_bucket]) AS uplift,
    mrr * uplift AS forecast_mrr
FROM (SELECT *, unnest((SELECT list(scenario) FROM scenario_config)) AS scenario FROM customer_health)
JOIN scenario_config USING (scenario)
JOIN customer_mrr USING (company_id, customer_id, month)
JOIN segment_config USING (company_id, segment)
