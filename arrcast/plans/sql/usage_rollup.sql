SELECT * EXCLUDE (n_events) FROM stream_usage_rollup
