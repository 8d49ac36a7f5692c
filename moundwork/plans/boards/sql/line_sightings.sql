-- uses: valid_snapshots
-- Every line of every valid snapshot; of a repeated name the last counts.
SELECT * EXCLUDE (position),
    CASE WHEN regexp_full_match(line, '\d+(\.\d+)?') THEN try_cast(line AS DOUBLE) END AS line_value
FROM (
    SELECT snapshot_id, board_id, received_at, snapshot_time, line_date, unnest(json_keys(props)) AS pitcher,
        unnest(json_extract_string(props, '$.*')) AS line, generate_subscripts(json_keys(props), 1) AS position
    FROM valid_snapshots
)
QUALIFY position = max(position) OVER (PARTITION BY snapshot_id, pitcher)
