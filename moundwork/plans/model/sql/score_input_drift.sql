-- uses: score_inputs_resolve, model_feature_stats
WITH figures AS (
    SELECT score_id, unnest(['age', 'era', 'whip']) AS feature, unnest([age, era, whip]) AS figure,
        unnest([age_source, era_source, whip_source]) = 'given' AS is_given
    FROM score_inputs_resolve
)
SELECT strftime(submitted_at, '%Y-%m') AS period, feature, count(*) AS requests,
    count(*) FILTER (NOT is_given) AS defaulted,
    count(*) FILTER (is_given AND figure < min_value) AS below_range,
    count(*) FILTER (is_given AND figure > max_value) AS above_range
FROM figures
JOIN score_requests USING (score_id)
JOIN model_feature_stats ON variable = feature
GROUP BY ALL
