SELECT game_id, at_bat_number, pitch_number, game_date, pitcher, batter, pitch_type, pitch_name,
    if(isnan(release_speed), NULL, release_speed) AS release_speed,
    if(isnan(release_spin_rate), NULL, release_spin_rate) AS release_spin_rate,
    zone, p_throws, stand, balls, strikes, outcome, loaded_at, min(loaded_at) OVER pitch AS first_loaded_at
FROM pitch_events
WINDOW pitch AS (PARTITION BY game_id, at_bat_number, pitch_number)
QUALIFY row_number() OVER (PARTITION BY game_id, at_bat_number, pitch_number ORDER BY loaded_at DESC) = 1
