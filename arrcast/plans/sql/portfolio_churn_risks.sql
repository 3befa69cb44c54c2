SELECT
    month, segment_filter,
    row_number() OVER (PARTITION BY month, segment_filter ORDER BY risk_rank, company_id, risks.segment)::INT AS "position",
    company_id, customer_id, coalesce(customer_name, customer_id::VARCHAR) AS customer_name, risks.segment,
    risk_rank, months_to_renewal, current_arr, p_renew, health_score, slope_bucket, risk_reason
FROM (SELECT *, unnest([segment, 'All']) AS segment_filter FROM churn_watchlist) AS risks
JOIN staged_customers USING (company_id, customer_id)
QUALIFY "position" <= 20
