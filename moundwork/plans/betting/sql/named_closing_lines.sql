-- uses: daily_line_movement, board_names as raw_names, name_forms
SELECT board_id, line_date, pitcher, closing_line, clean_name
FROM daily_line_movement JOIN name_forms ON pitcher = raw_name
