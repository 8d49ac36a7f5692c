SELECT * FROM pitch_events WHERE pitcher IS NOT NULL AND pitch_type IS NOT NULL
