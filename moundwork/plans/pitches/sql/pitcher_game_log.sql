-- uses: pitch_feed_upsert as current_pitches, register_names
SELECT pitcher, game_id, min(game_date) AS game_date, coalesce(r.name, 'Pitcher_' || pitcher) AS name,
    count(*) AS pitches, count(DISTINCT at_bat_number) AS batters_faced,
    count(*) FILTER (outcome = 'strikeout') AS strikeouts, count(*) FILTER (outcome = 'walk') AS walks,
    avg(release_speed) AS mean_speed, max(release_speed) AS max_speed
FROM current_pitches LEFT JOIN register_names r USING (pitcher)
WHERE pitcher IS NOT NULL
GROUP BY pitcher, game_id, r.name
