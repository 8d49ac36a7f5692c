-- uses: valid_snapshots, register_names, board_names as raw_names, name_forms
WITH wanted AS (
    SELECT raw_name AS board_name, clean_name FROM name_forms
    WHERE raw_name IN (SELECT unnest(listed) FROM valid_snapshots) AND clean_name NOT IN ('', 'TBD')
),
closest AS (
    SELECT board_name, pitcher, name, levenshtein(lower(clean_name), lower(name))::INTEGER AS distance
    FROM wanted JOIN register_names ON abs(length(clean_name) - length(name)) <= 2
    QUALIFY distance <= 2 AND distance = min(distance) OVER (PARTITION BY board_name)
)
SELECT board_name, min(pitcher) AS pitcher, arg_min(name, pitcher) AS register_name, min(distance) AS distance,
    count(pitcher) AS tied_candidates
FROM wanted LEFT JOIN closest USING (board_name)
GROUP BY board_name
