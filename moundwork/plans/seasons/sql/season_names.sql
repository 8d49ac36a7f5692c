-- The names in both season sources and the register.
SELECT name FROM season_basic
UNION ALL SELECT name FROM season_advanced
UNION ALL SELECT name FROM player_register
