-- uses: parsed_snapshots
SELECT *, snapshot_time::DATE AS line_date FROM parsed_snapshots WHERE status = 'valid'
