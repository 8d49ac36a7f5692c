-- uses: pitch_feed_upsert as current_pitches
SELECT pitcher, game_date, count(*) AS pitches, count(pitch_type) AS typed_pitches,
    count(*) FILTER (outcome = 'strikeout') AS strikeouts, avg(release_speed) AS mean_speed,
    max(release_speed) AS max_speed
FROM current_pitches
WHERE pitcher IS NOT NULL
GROUP BY ALL
