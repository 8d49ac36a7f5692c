-- uses: parsed_snapshots, line_sightings
SELECT snapshot_id, s.board_id, status, s.snapshot_time, len(listed)::INTEGER AS pitchers_count,
    CASE WHEN status = 'valid' THEN count(pitcher) END::INTEGER AS props_count,
    CASE WHEN status = 'valid' THEN count(pitcher) FILTER (NOT list_contains(listed, pitcher)) END::INTEGER
        AS unlisted_count
FROM parsed_snapshots s LEFT JOIN line_sightings USING (snapshot_id)
GROUP BY snapshot_id, s.board_id, status, s.snapshot_time, listed
