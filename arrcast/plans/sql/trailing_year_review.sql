SELECT
    month, sum(total_forecast_mrr) AS total_forecast_mrr, sum(total_actual_mrr) AS total_actual_mrr,
    sum(forecast_error) AS variance, avg(avg_confidence_score) AS avg_confidence_score
FROM executive_summary
WHERE scenario = 'base' AND month > (SELECT max(month) FROM executive_summary) - to_months(12)
GROUP BY ALL
