-- uses: standard_basic, standard_advanced
WITH classified AS (
    SELECT season, name, true AS is_basic,
        (SELECT count(*) FROM standard_advanced a
         WHERE a.season = b.season AND a.name = b.name AND a.team IS NOT DISTINCT FROM b.team) AS partners,
        EXISTS (SELECT 1 FROM standard_advanced a WHERE a.season = b.season AND a.name = b.name) AS name_occurs
    FROM standard_basic b
    UNION ALL
    SELECT season, name, false,
        (SELECT count(*) FROM standard_basic b
         WHERE a.season = b.season AND a.name = b.name AND a.team IS NOT DISTINCT FROM b.team),
        NULL
    FROM standard_advanced a
)
SELECT season,
    count(*) FILTER (is_basic) AS basic_rows,
    count(*) FILTER (NOT is_basic) AS advanced_rows,
    count(*) FILTER (is_basic AND partners > 0) AS matched_rows,
    count(*) FILTER (is_basic AND partners = 0 AND name_occurs) AS other_team_rows,
    count(*) FILTER (is_basic AND NOT name_occurs) AS unmatched_rows,
    coalesce(sum(partners - 1) FILTER (is_basic AND partners > 0), 0)::BIGINT AS added_rows,
    count(*) FILTER (NOT is_basic AND partners = 0) AS unused_advanced_rows,
    count(*) FILTER (is_basic AND name = '') AS blank_name_rows
FROM classified
GROUP BY season
