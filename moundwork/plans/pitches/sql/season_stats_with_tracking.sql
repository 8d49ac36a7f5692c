-- uses: pitch_feed_upsert as current_pitches, pitcher_season_totals, register_names
WITH linked AS (
    SELECT name, season, strikeouts_per_game, count(r.pitcher) AS register_matches,
        CASE WHEN count(r.pitcher) = 1 THEN min(r.pitcher) END AS pitcher
    FROM pitcher_season_totals LEFT JOIN register_names r USING (name)
    GROUP BY name, season, strikeouts_per_game
)
SELECT l.*, count(p.game_id) AS total_pitches, count(DISTINCT game_date) AS games_pitched,
    avg(release_speed) AS mean_speed, max(release_speed) AS max_speed, avg(release_spin_rate) AS mean_spin
FROM linked l
LEFT JOIN current_pitches p ON p.pitcher = l.pitcher AND year(game_date) = season AND pitch_type IS NOT NULL
GROUP BY ALL
