WITH earlier AS (
    SELECT company_id, customer_id, (month + to_months(1))::DATE AS month, mrr AS mrr_pre_renewal FROM customer_mrr
), due AS (
    SELECT company_id, customer_id, month, segment, mrr_pre_renewal
    FROM customer_mrr
    JOIN earlier USING (company_id, customer_id, month)
    JOIN staged_customers USING (company_id, customer_id)
    JOIN closing_months USING (company_id)
    WHERE month = closing_month
), assessed AS (
    SELECT
        due.*, coalesce(known.health_score, 5) AS health_score, coalesce(known.slope_bucket, 'flat') AS slope_bucket,
        unnest(['base', 'upside', 'downside']) AS scenario
    FROM due
    ASOF LEFT JOIN customer_health AS known
        ON due.company_id = known.company_id AND due.customer_id = known.customer_id AND due.month > known.month
), rated AS (
    SELECT *, least(0.99, greatest(0.05,
        renewal_baseline_p
        + [-0.12, -0.12, -0.12, -0.05, -0.05, 0.02, 0.02, 0.05, 0.05, 0.05][health_score]
        + MAP {'growing': 0.03, 'flat': 0, 'declining': -0.04}[slope_bucket]
    )) AS by_rules
    FROM assessed JOIN segment_config USING (company_id, segment)
)
SELECT
    company_id, customer_id, scenario, month, segment, mrr_pre_renewal, health_score, slope_bucket,
    least(0.99, greatest(0.05,
        by_rules + MAP {'base': 0, 'upside': renewal_upside_add, 'downside': -renewal_downside_sub}[scenario]
    )) AS p_renew,
    mrr_pre_renewal * p_renew AS forecast_mrr
FROM rated
