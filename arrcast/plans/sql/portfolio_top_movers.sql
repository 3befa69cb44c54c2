SELECT
    month, segment_filter,
    row_number() OVER (
        PARTITION BY month, segment_filter ORDER BY mover_rank, abs(arr_delta) DESC, company_id, segment
    )::INT AS "position",
    company_id, customer_id, customer_name, segment, mover_rank, arr_delta, bridge_category, health_score, slope_bucket
FROM (SELECT *, unnest([segment, 'All']) AS segment_filter FROM top_arr_movers)
QUALIFY "position" <= 10
