-- uses: board_games, valid_snapshots, board_names as raw_names, name_forms, register_names, pitcher_game_log
WITH ids AS (
    SELECT raw_name AS listed, min(pitcher) AS id
    FROM name_forms JOIN register_names ON name = clean_name WHERE name <> 'TBD' GROUP BY 1 HAVING count(*) = 1
), sides AS (
    SELECT snapshot_id, game_no, g.board_id, away_pitcher, home_pitcher, a.id AS away_id, h.id AS home_id,
        (SELECT list(game_id) FROM pitcher_game_log WHERE pitcher = a.id AND game_date = snapshot_time::DATE) AS away,
        (SELECT list(game_id) FROM pitcher_game_log WHERE pitcher = h.id AND game_date = snapshot_time::DATE) AS home
    FROM board_games g JOIN valid_snapshots USING (snapshot_id)
    LEFT JOIN ids a ON a.listed = away_pitcher LEFT JOIN ids h ON h.listed = home_pitcher
)
SELECT * EXCLUDE (away, home),
    CASE WHEN away_id IS NULL OR home_id IS NULL THEN 'unknown_pitcher' WHEN away_id = home_id THEN 'same_pitcher'
        WHEN list_has_any(away, home) THEN 'confirmed' WHEN away IS NULL AND home IS NULL THEN 'untracked'
        WHEN away IS NULL OR home IS NULL THEN 'one_sided' ELSE 'mispaired' END AS status,
    CASE WHEN status = 'confirmed' THEN list_min(list_intersect(away, home)) END AS game_id
FROM sides
