-- uses: valid_snapshots
-- Every name in the snapshots' lists and lines.
SELECT unnest(listed || json_keys(props)) AS name FROM valid_snapshots
