-- uses: standard_basic
SELECT name, pitcher_id, count(*) OVER (PARTITION BY pitcher_id) AS names_with_id, count(*) AS row_count,
    min(season) AS first_season, max(season) AS last_season
FROM standard_basic
GROUP BY name, pitcher_id
