-- uses: line_sightings
SELECT board_id, pitcher, line, snapshot_id, snapshot_time,
    min(snapshot_time) OVER (PARTITION BY board_id, pitcher) AS first_seen
FROM line_sightings
QUALIFY row_number() OVER (PARTITION BY board_id, pitcher ORDER BY snapshot_time DESC, snapshot_id DESC) = 1
