SELECT run_date, company_id, month, segment, scenario, forecast_mrr_total, actual_mrr
FROM (
    SELECT (SELECT day FROM last_run) AS run_date, * FROM scenario_forecast_as_of_last_run
    UNION ALL
    SELECT (SELECT day FROM run_before_last), * FROM scenario_forecast_as_of_run_before_last
)
