-- The basic rows that become samples, before infinite features are replaced.
SELECT season, name AS raw_name, tm AS team, g AS games, age, era, whip, so / g AS target
FROM season_basic
WHERE NOT isnan(age) AND NOT isnan(era) AND NOT isnan(whip) AND so IS NOT NULL AND g <> 0
