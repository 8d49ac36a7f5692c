-- uses: standard_basic
WITH totals AS (
    SELECT CASE grouping(season, team) WHEN 0 THEN 'team' WHEN 1 THEN 'season' ELSE 'all' END AS level,
        season, team, count(*) AS records, count(DISTINCT nullif(name, '')) AS pitchers,
        coalesce(sum(b.strikeouts) FILTER (b.games IS NOT NULL), 0)::BIGINT AS strikeouts,
        coalesce(sum(b.games) FILTER (b.strikeouts IS NOT NULL), 0)::BIGINT AS games
    FROM standard_basic b
    GROUP BY ROLLUP (season, team)
)
SELECT *, strikeouts / nullif(games, 0) AS strikeouts_per_game FROM totals
