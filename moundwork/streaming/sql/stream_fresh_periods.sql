-- uses: valid_snapshots
WITH flagged AS (
    SELECT *, coalesce(
        snapshot_time > lag(snapshot_time) OVER (PARTITION BY board_id ORDER BY snapshot_time) + INTERVAL 1 HOUR, true)
        AS is_start
    FROM valid_snapshots
),
numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY board_id ORDER BY snapshot_time) AS period_no FROM flagged
)
SELECT board_id, min(snapshot_time) AS period_start, max(snapshot_time) + INTERVAL 1 HOUR AS period_end,
    count(*) AS snapshots
FROM numbered
GROUP BY board_id, period_no
