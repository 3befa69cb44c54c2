SELECT
    month, scenario, coalesce(segment, 'All') AS segment, count(*) AS n_cells,
    count(*) FILTER (drift_flag) AS drifted_cells, sum(drift) AS drift
FROM forecast_drift
GROUP BY month, scenario, ROLLUP (segment)
