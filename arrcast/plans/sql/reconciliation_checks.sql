SELECT
    company_id, month, segment, scenario, ending_arr, starting_arr + net_new_arr AS ending_arr_recomputed,
    if(abs(ending_arr - ending_arr_recomputed) > 0.01, ending_arr - ending_arr_recomputed, 0) AS arr_diff,
    arr_diff = 0 AS arr_ok, forecast_mrr_total,
    forecast_mrr_renewal + forecast_mrr_new_biz + forecast_mrr_expansion AS component_sum_mrr,
    abs(forecast_mrr_total - component_sum_mrr) <= 0.01 AS forecast_ok
FROM arr_waterfall JOIN scenario_forecast USING (company_id, month, segment, scenario)
