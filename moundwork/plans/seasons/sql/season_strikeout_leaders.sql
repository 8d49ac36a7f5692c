-- uses: pitcher_season_totals
SELECT season,
    (row_number() OVER (PARTITION BY season ORDER BY strikeouts_per_game DESC, strikeouts DESC, name))::INTEGER
        AS place,
    name, games, strikeouts, strikeouts_per_game
FROM pitcher_season_totals
WHERE games >= 10
QUALIFY place <= 10
