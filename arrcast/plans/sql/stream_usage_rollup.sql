SELECT
    company_id, date_trunc('month', make_timestamp(epoch_us(event_ts)))::DATE AS month, customer_id,
    lower(feature_key) AS feature_key, count(*) AS n_events, coalesce(sum(event_count), 0)::DOUBLE AS usage_count,
    count(DISTINCT user_id)::INT AS active_users
FROM (SELECT DISTINCT ON (event_id) * FROM usage_events)
WHERE customer_id IS NOT NULL AND feature_key IS NOT NULL
GROUP BY ALL
