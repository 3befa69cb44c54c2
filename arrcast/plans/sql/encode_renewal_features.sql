WITH filled AS (
    SELECT
        company_id, customer_id, renewal_month,
        dense_rank() OVER (ORDER BY renewal_month DESC) > if(count(DISTINCT renewal_month) OVER () > 3, 3, 1) AS trains,
        coalesce(segment, '__null__') AS segment_index, coalesce(segment_group, '__null__') AS segment_group_index,
        coalesce(slope_bucket, '__null__') AS slope_index, mrr_pre_renewal AS z_mrr,
        months_to_renewal AS z_months_to_renewal, coalesce(health_score, 0) AS z_health,
        coalesce(trailing_usage_per_user, 0) AS z_usage, coalesce(tenure_months, 0) AS z_tenure
    FROM renewal_features
)
SELECT
    company_id, customer_id, renewal_month, if(trains, 'train', 'validation') AS split,
    list_position(list_sort(list(DISTINCT COLUMNS('.*_index')) FILTER (trains) OVER ()), COLUMNS('.*_index')) - 1 AS "\0",
    (COLUMNS('z_.*') - avg(COLUMNS('z_.*')) FILTER (trains) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('z_.*')) FILTER (trains) OVER (), 0), 1) AS "\0"
FROM filled
