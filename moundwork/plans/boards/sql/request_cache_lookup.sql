-- uses: parsed_snapshots
WITH views AS (SELECT DISTINCT * FROM board_requests WHERE route = '/'),
arrivals AS (
    SELECT * FROM parsed_snapshots QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY board_id, received_at)
)
SELECT request_id, v.board_id, snapshot_id,
    CASE
        WHEN snapshot_id IS NULL THEN 'missing'
        WHEN a.status <> 'valid' THEN 'invalid'
        WHEN requested_at < snapshot_time + INTERVAL 1 HOUR THEN 'fresh'
        ELSE 'stale'
    END AS status,
    (epoch_us(requested_at) - epoch_us(snapshot_time)) / 1e6 AS age_seconds
FROM views v ASOF LEFT JOIN arrivals a ON a.board_id = v.board_id AND requested_at >= received_at
