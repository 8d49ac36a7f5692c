-- uses: model_samples
WITH fields AS (
    SELECT score_id, 'age' AS feature, age AS typed, (SELECT avg(age) FROM model_samples) AS mean FROM score_requests
    UNION ALL SELECT score_id, 'era', era, (SELECT avg(era) FROM model_samples) FROM score_requests
    UNION ALL SELECT score_id, 'whip', whip, (SELECT avg(whip) FROM model_samples) FROM score_requests
),
resolved AS (
    SELECT score_id, feature, regexp_replace(typed, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS text,
        CASE
            WHEN text IS NULL THEN 'absent'
            WHEN text = '' THEN 'blank'
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE)) THEN 'given'
            ELSE 'invalid'
        END AS origin,
        CASE origin WHEN 'absent' THEN 0 WHEN 'given' THEN try_cast(text AS DOUBLE) ELSE mean END AS figure
    FROM fields
)
SELECT score_id,
    max(figure) FILTER (feature = 'age') AS age,
    max(figure) FILTER (feature = 'era') AS era,
    max(figure) FILTER (feature = 'whip') AS whip,
    max(origin) FILTER (feature = 'age') AS age_source,
    max(origin) FILTER (feature = 'era') AS era_source,
    max(origin) FILTER (feature = 'whip') AS whip_source
FROM resolved
GROUP BY score_id
