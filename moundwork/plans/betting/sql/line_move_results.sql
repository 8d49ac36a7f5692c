-- uses: line_settlement, daily_line_movement
SELECT CASE sign(s.closing_line - opening_line) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'level' END AS direction,
    count(*) AS lines,
    avg(abs(strikeouts - opening_line)) AS opening_mae,
    avg((strikeouts > opening_line)::INT) FILTER (strikeouts <> opening_line) AS opening_over_rate,
    avg(abs(strikeouts - s.closing_line)) AS closing_mae,
    avg((result = 'over')::INT) FILTER (result <> 'push') AS closing_over_rate
FROM line_settlement s
JOIN daily_line_movement USING (board_id, line_date, pitcher)
WHERE strikeouts IS NOT NULL
GROUP BY direction
