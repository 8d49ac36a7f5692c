-- uses: pitcher_game_log
SELECT pitcher, game_id, game_date, strikeouts, (count(*) OVER recent)::INTEGER AS recent_games,
    avg(strikeouts) OVER recent AS recent_strikeouts_per_game,
    sum(strikeouts) OVER recent / sum(batters_faced) OVER recent AS recent_strikeout_rate,
    avg(strikeouts) OVER season AS season_strikeouts_per_game,
    (game_date - max(game_date) OVER recent)::INTEGER AS rest_days
FROM pitcher_game_log
WINDOW recent AS (PARTITION BY pitcher ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    season AS (
        PARTITION BY pitcher, year(game_date) ORDER BY game_date, game_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
