-- uses: named_closing_lines, register_names, pitcher_game_log
WITH ids AS (SELECT name, min(pitcher) AS pitcher_id FROM register_names GROUP BY name HAVING count(*) = 1),
first_games AS (SELECT * FROM pitcher_game_log QUALIFY game_id = min(game_id) OVER (PARTITION BY pitcher, game_date))
SELECT board_id, line_date, l.pitcher, closing_line, pitcher_id, game_id, strikeouts,
    CASE
        WHEN pitcher_id IS NULL THEN 'unknown_pitcher'
        WHEN game_id IS NULL THEN 'no_game'
        WHEN strikeouts > closing_line THEN 'over'
        WHEN strikeouts < closing_line THEN 'under'
        ELSE 'push'
    END AS result
FROM named_closing_lines l
LEFT JOIN ids ON ids.name = clean_name
LEFT JOIN first_games g ON g.pitcher = pitcher_id AND game_date = line_date
