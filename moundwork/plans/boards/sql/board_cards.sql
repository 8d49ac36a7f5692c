-- uses: valid_snapshots, line_sightings
-- The list entries that a board shows.
SELECT snapshot_id, position, pitcher, line
FROM (SELECT snapshot_id, unnest(listed) AS pitcher, generate_subscripts(listed, 1) AS position FROM valid_snapshots)
JOIN line_sightings USING (snapshot_id, pitcher)
WHERE pitcher <> 'TBD' AND line <> 'Not Available'
