WITH recent AS (
    SELECT * FROM classification_metrics
    WHERE segment = 'all'
    QUALIFY dense_rank() OVER (PARTITION BY dataset ORDER BY cutoff_month DESC) <= 6
), scores AS (
    SELECT
        dataset, model_name,
        avg(logloss + brier / 2) + coalesce(stddev_samp(logloss) / 4 + stddev_samp(brier) / 10, 0) AS score
    FROM recent
    GROUP BY ALL
), contest AS (
    SELECT
        dataset, arg_min(model_name, score) AS leader,
        CASE count(score)
            WHEN 0 THEN 'no_backtest_data_default'
            WHEN 1 THEN 'single_model'
            ELSE if(min(score) > 0.99 * max(score), 'stability_guardrail', 'champion')
        END AS selection_reason,
        max(score) FILTER (model_name = 'logistic') AS score_logistic,
        max(score) FILTER (model_name = 'boosted') AS score_boosted
    FROM (SELECT unnest(['renewals', 'deals']) AS dataset) LEFT JOIN scores USING (dataset)
    GROUP BY dataset
)
SELECT
    dataset, if(selection_reason IN ('champion', 'single_model'), leader, 'logistic') AS preferred_model,
    selection_reason, score_logistic, score_boosted
FROM contest
