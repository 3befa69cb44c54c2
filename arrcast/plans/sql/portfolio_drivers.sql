SELECT
    month, scenario, coalesce(segment, 'All') AS segment, sum(renewal_delta) AS renewal_delta,
    sum(new_biz_delta) AS new_biz_delta, sum(expansion_delta) AS expansion_delta, sum(residual_delta) AS residual_delta,
    last(top_driver ORDER BY largest, top_driver) AS top_driver, avg(top_driver_share) AS top_driver_share
FROM (
    SELECT *, round(greatest(abs(renewal_delta), abs(new_biz_delta), abs(expansion_delta)), 6) AS largest
    FROM forecast_drivers
)
GROUP BY month, scenario, ROLLUP (segment)
