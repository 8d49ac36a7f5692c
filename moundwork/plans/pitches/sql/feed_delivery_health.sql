WITH pitches AS (
    SELECT game_date, loaded_at, count(*) OVER pitch AS deliveries, min(loaded_at) OVER pitch AS first_loaded_at
    FROM pitch_events
    WINDOW pitch AS (PARTITION BY game_id, at_bat_number, pitch_number)
    QUALIFY row_number() OVER (pitch ORDER BY loaded_at DESC) = 1
)
SELECT strftime(game_date, '%Y-%m') AS period, count(*) AS pitches, sum(deliveries - 1)::BIGINT AS surplus_rows,
    count(*) FILTER (loaded_at <> first_loaded_at) AS corrected_pitches,
    count(*) FILTER (first_loaded_at::DATE - game_date > 2) AS late_pitches,
    max(loaded_at::DATE - game_date)::INT AS days_to_settle
FROM pitches
GROUP BY ALL
