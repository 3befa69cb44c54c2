WITH candidates AS (
    SELECT
        company_id, month_spine.month, customer_id, segment,
        date_diff('month', month_spine.month, due.month)::INT AS months_to_renewal,
        p_renew, health_score, slope_bucket, mrr_pre_renewal
    FROM renewal_forecast AS due
    JOIN month_spine ON date_diff('month', month_spine.month, due.month) BETWEEN 1 AND 3
    WHERE scenario = 'base'
    UNION ALL BY NAME
    SELECT company_id, month, customer_id, segment, health_score, slope_bucket
    FROM customer_health
    WHERE health_score <= 4 OR slope_bucket = 'declining'
), listed AS (
    SELECT DISTINCT ON (company_id, month, customer_id) * FROM candidates ORDER BY months_to_renewal NULLS LAST
)
SELECT
    company_id, month, customer_id, segment, months_to_renewal, coalesce(arr, 12 * mrr_pre_renewal, 0) AS current_arr,
    p_renew, health_score, slope_bucket,
    rtrim(concat(
        format('Renewal in {} months; ', months_to_renewal),
        if(health_score <= 4, format('Low health ({}); ', health_score), ''),
        if(slope_bucket = 'declining', 'Declining usage', '')
    )) AS risk_reason,
    row_number() OVER (
        PARTITION BY company_id, month, segment
        ORDER BY slope_bucket = 'declining' DESC, health_score, months_to_renewal NULLS LAST, customer_id
    )::INT AS risk_rank
FROM listed LEFT JOIN customer_mrr USING (company_id, customer_id, month)
