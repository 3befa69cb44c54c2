WITH projected AS (
    SELECT
        company_id, month, segment, scenario, 12 * forecast_mrr_total AS closing,
        coalesce(12 * lag(forecast_mrr_total) OVER (PARTITION BY company_id, segment, scenario ORDER BY month), 0) AS opening
    FROM scenario_forecast
    WHERE scenario != 'base'
), amounts AS (
    SELECT
        company_id, month, segment, scenario, sum(arr_prior) AS starting_arr,
        sum(arr_delta) FILTER (bridge_category = 'NEW') AS new_arr,
        sum(arr_delta) FILTER (bridge_category = 'EXPANSION') AS expansion_arr,
        -sum(arr_delta) FILTER (bridge_category = 'CONTRACTION') AS contraction_arr,
        -sum(arr_delta) FILTER (bridge_category = 'CHURN') AS churn_arr,
        sum(arr_current) AS ending_arr
    FROM scenario_forecast LEFT JOIN arr_bridge USING (company_id, month, segment, scenario)
    WHERE scenario = 'base'
    GROUP BY ALL
    UNION ALL
    SELECT
        company_id, month, segment, scenario, opening,
        greatest(closing - opening, 0), 0, 0, greatest(opening - closing, 0), closing
    FROM projected
), cleaned AS (
    SELECT company_id, month, segment, scenario, if(abs(COLUMNS('.*_arr')) >= 1e-6, COLUMNS('.*_arr'), 0) AS "\0"
    FROM amounts
)
SELECT
    *, new_arr + expansion_arr - contraction_arr - churn_arr AS net_new_arr,
    1 + (expansion_arr - contraction_arr - churn_arr) / nullif(starting_arr, 0) AS nrr,
    1 - (contraction_arr + churn_arr) / nullif(starting_arr, 0) AS grr
FROM cleaned
