-- uses: standard_basic
WITH filled AS (
    SELECT name, season, team, coalesce(games, 0) AS g, coalesce(strikeouts, 0) AS so,
        coalesce(earned_runs, 0) AS er, coalesce(hits_allowed, 0) AS h, coalesce(walks, 0) AS bb,
        if(innings_pitched BETWEEN 0 AND 10000, innings_pitched, 0) AS ip,
        (3 * floor(ip) + round((ip - floor(ip)) * 10))::BIGINT AS row_outs
    FROM standard_basic
    WHERE name <> ''
),
counted AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (
        PARTITION BY name, season, team ORDER BY g DESC, row_outs DESC, so DESC, er DESC, h DESC, bb DESC) = 1
)
SELECT name, season, count(*)::INTEGER AS teams, sum(g)::BIGINT AS games, sum(row_outs)::BIGINT AS outs,
    sum(so)::BIGINT AS strikeouts, 27 * sum(er) / nullif(sum(row_outs), 0) AS era,
    3 * sum(h + bb) / nullif(sum(row_outs), 0) AS whip, sum(so) / nullif(sum(g), 0) AS strikeouts_per_game,
    (sum(sum(so)) OVER (PARTITION BY name ORDER BY season))::BIGINT AS career_strikeouts
FROM counted
GROUP BY name, season
