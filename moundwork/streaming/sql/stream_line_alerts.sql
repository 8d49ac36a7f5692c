-- uses: line_sightings
WITH numeric_sightings AS (SELECT * FROM line_sightings WHERE line_value IS NOT NULL)
SELECT snapshot_id, pitcher, board_id, snapshot_time AS moved_at,
    lag(line_value) OVER (PARTITION BY board_id, pitcher, line_date ORDER BY snapshot_time) AS old_line,
    line_value AS new_line
FROM numeric_sightings s
WHERE NOT EXISTS (
    SELECT 1 FROM numeric_sightings e
    WHERE e.board_id = s.board_id AND e.pitcher = s.pitcher AND e.line_date = s.line_date
        AND (e.received_at, e.snapshot_id) < (s.received_at, s.snapshot_id) AND e.snapshot_time >= s.snapshot_time
)
QUALIFY old_line <> new_line
