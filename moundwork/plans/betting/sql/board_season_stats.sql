-- uses: named_closing_lines, pitcher_season_totals
SELECT board_id, line_date, pitcher, closing_line, season AS stats_season, era, whip, strikeouts_per_game,
    CASE
        WHEN strikeouts_per_game > closing_line THEN 'over'
        WHEN strikeouts_per_game < closing_line THEN 'under'
        WHEN strikeouts_per_game = closing_line THEN 'even'
        ELSE 'unknown'
    END AS lean
FROM named_closing_lines ASOF LEFT JOIN pitcher_season_totals ON name = clean_name AND year(line_date) > season
