-- uses: valid_snapshots
SELECT request_id, v.board_id, requested_at, count(snapshot_id) AS fresh_snapshots,
    last(snapshot_id ORDER BY snapshot_time, snapshot_id) AS newest_snapshot_id
FROM (SELECT DISTINCT * FROM board_requests WHERE route = '/') v
LEFT JOIN valid_snapshots s
    ON s.board_id = v.board_id AND snapshot_time <= requested_at AND snapshot_time > requested_at - INTERVAL 1 HOUR
GROUP BY ALL
