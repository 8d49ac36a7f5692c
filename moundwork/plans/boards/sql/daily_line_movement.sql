-- uses: line_sightings
WITH ordered AS (
    SELECT *, lag(line_value) OVER (PARTITION BY board_id, line_date, pitcher ORDER BY snapshot_time, snapshot_id)
        AS value_before
    FROM line_sightings
    WHERE line_value IS NOT NULL AND pitcher NOT IN ('', 'TBD')
)
SELECT board_id, line_date, pitcher, first(line_value ORDER BY snapshot_time, snapshot_id) AS opening_line,
    last(line_value ORDER BY snapshot_time, snapshot_id) AS closing_line, min(line_value) AS low_line,
    max(line_value) AS high_line, max(snapshot_time) AS closed_at, count(*) AS sightings,
    count(*) FILTER (line_value <> value_before) AS moves
FROM ordered
GROUP BY ALL
