WITH totals AS (
    SELECT month, scenario, coalesce(segment, 'All') AS segment, sum(COLUMNS('.*_arr')) AS "\0"
    FROM arr_waterfall
    GROUP BY month, scenario, ROLLUP (segment)
), cleaned AS (
    SELECT month, scenario, segment, if(abs(COLUMNS('.*_arr')) < 1e-6, 0, COLUMNS('.*_arr')) AS "\0" FROM totals
), audited AS (
    SELECT month, scenario, coalesce(segment, 'All') AS segment, bool_and(arr_ok) AS reconciled, sum(arr_diff) AS arr_diff
    FROM reconciliation_checks
    GROUP BY month, scenario, ROLLUP (segment)
), sized AS (
    SELECT *, [new_arr, expansion_arr, contraction_arr, churn_arr] AS sizes, greatest(starting_arr, ending_arr) > 0 AS live
    FROM cleaned
)
SELECT
    sized.* EXCLUDE (sizes, live),
    1 + (expansion_arr - contraction_arr - churn_arr) / nullif(starting_arr, 0) AS nrr,
    1 - (contraction_arr + churn_arr) / nullif(starting_arr, 0) AS grr,
    reconciled, arr_diff,
    ['New', 'Expansion', 'Contraction', 'Churn'][list_position(sizes, list_max(sizes))] AS largest_movement,
    live AND row_number() OVER (PARTITION BY scenario, segment, live ORDER BY month DESC) <= 6 AS is_recent
FROM sized JOIN audited USING (month, scenario, segment)
