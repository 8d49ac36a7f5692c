-- uses: valid_snapshots, line_sightings
WITH pairs AS (
    SELECT snapshot_id, board_id,
        lag(snapshot_id) OVER (PARTITION BY board_id, line_date ORDER BY snapshot_time, snapshot_id)
            AS previous_snapshot_id
    FROM valid_snapshots
    QUALIFY previous_snapshot_id IS NOT NULL
),
earlier AS (
    SELECT p.*, pitcher, line AS old_line FROM pairs p JOIN line_sightings s ON s.snapshot_id = previous_snapshot_id
),
later AS (SELECT p.*, pitcher, line AS new_line FROM pairs p JOIN line_sightings s ON s.snapshot_id = p.snapshot_id)
SELECT snapshot_id, pitcher, board_id, previous_snapshot_id,
    CASE WHEN old_line IS NULL THEN 'added' WHEN new_line IS NULL THEN 'removed' ELSE 'moved' END AS change_kind,
    old_line, new_line
FROM earlier FULL JOIN later USING (snapshot_id, board_id, previous_snapshot_id, pitcher)
WHERE old_line IS DISTINCT FROM new_line
