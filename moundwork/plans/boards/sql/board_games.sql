-- uses: valid_snapshots, line_sightings
WITH games AS (
    SELECT snapshot_id, game_no::INTEGER AS game_no, board_id, listed[2 * game_no - 1] AS away_pitcher,
        coalesce(listed[2 * game_no], 'TBD') AS home_pitcher
    FROM (SELECT *, unnest(generate_series(1, (len(listed) + 1) // 2)) AS game_no FROM valid_snapshots)
)
SELECT g.*, coalesce(a.line, 'Not Available') AS away_strikeouts, coalesce(h.line, 'Not Available') AS home_strikeouts,
    'TBD' AS away_team, 'TBD' AS home_team, 'TBD' AS game_time
FROM games g
LEFT JOIN line_sightings a ON a.snapshot_id = g.snapshot_id AND a.pitcher = away_pitcher
LEFT JOIN line_sightings h ON h.snapshot_id = g.snapshot_id AND h.pitcher = home_pitcher
