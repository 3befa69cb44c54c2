SELECT month, scenario, coalesce(segment, 'All') AS segment, count(*) AS n_cells, avg(COLUMNS('.*_ratio.*')) AS "\0"
FROM forecast_coverage
GROUP BY month, scenario, ROLLUP (segment)
