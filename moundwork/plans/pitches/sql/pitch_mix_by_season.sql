-- uses: pitch_feed_upsert as current_pitches
WITH mix AS (
    SELECT pitcher, year(game_date)::INTEGER AS season, pitch_type, count(*) AS pitches,
        count(*) FILTER (stand = 'L') AS to_left, count(*) FILTER (stand = 'R') AS to_right,
        avg(release_speed) AS mean_speed, avg(release_spin_rate) AS mean_spin
    FROM current_pitches
    WHERE pitcher IS NOT NULL AND pitch_type IS NOT NULL
    GROUP BY ALL
)
SELECT m.pitcher, m.season, m.pitch_type, m.pitches,
    m.pitches / sum(m.pitches) OVER (PARTITION BY m.pitcher, m.season) AS usage_share,
    m.to_left, m.to_right, m.mean_speed, m.mean_spin, p.mean_speed AS prev_mean_speed
FROM mix m LEFT JOIN mix p ON p.pitcher = m.pitcher AND p.pitch_type = m.pitch_type AND p.season = m.season - 1
