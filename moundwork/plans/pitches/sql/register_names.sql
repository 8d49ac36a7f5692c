-- uses: season_name_forms
SELECT pitcher, clean_name AS name
FROM player_register JOIN season_name_forms ON player_register.name = raw_name
WHERE clean_name <> ''
