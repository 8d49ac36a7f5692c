-- uses: line_sightings
WITH flagged AS (
    SELECT *, line IS DISTINCT FROM lag(line) OVER (PARTITION BY board_id, pitcher ORDER BY snapshot_time, snapshot_id)
        AS is_new
    FROM line_sightings
),
numbered AS (
    SELECT *, (sum(is_new::INTEGER) OVER (PARTITION BY board_id, pitcher ORDER BY snapshot_time, snapshot_id))::INTEGER
        AS version_no
    FROM flagged
)
SELECT board_id, pitcher, version_no, line, min(snapshot_time) AS valid_from,
    lead(min(snapshot_time)) OVER (PARTITION BY board_id, pitcher ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY board_id, pitcher, version_no, line
