-- uses: valid_snapshots, board_cards
SELECT snapshot_id, board_id, ((len(listed) + 1) // 2)::INTEGER AS games,
    count(position)::INTEGER AS pitchers_with_props,
    (count(*) FILTER (position % 2 = 1))::INTEGER AS away_with_props,
    (count(*) FILTER (position % 2 = 0))::INTEGER AS home_with_props,
    len(listed) = 0 AS is_empty, strftime(line_date, '%A, %B %d, %Y') AS date_label
FROM valid_snapshots LEFT JOIN board_cards USING (snapshot_id)
GROUP BY snapshot_id, board_id, listed, line_date
