-- One profile per pitcher from feed, which the using statement provides.
SELECT pitcher AS pitcher_id, 'Pitcher_' || pitcher AS pitcher_name, count(*) AS total_pitches,
    count(DISTINCT game_date) AS games_pitched, avg(if(isnan(release_speed), NULL, release_speed)) AS mean_speed,
    max(if(isnan(release_speed), NULL, release_speed)) AS max_speed,
    avg(if(isnan(release_spin_rate), NULL, release_spin_rate)) AS mean_spin,
    coalesce(mode(pitch_name ORDER BY pitch_name), 'Unknown') AS top_pitch_name,
    coalesce(mode(zone ORDER BY zone), 0) AS top_zone,
    any_value(p_throws ORDER BY game_date, game_id, at_bat_number, pitch_number, loaded_at) AS p_throws,
    coalesce(mode(stand ORDER BY stand), 'R') AS top_stand,
    coalesce(sum(balls), 0)::BIGINT AS balls, coalesce(sum(strikes), 0)::BIGINT AS strikes
FROM feed
GROUP BY pitcher
