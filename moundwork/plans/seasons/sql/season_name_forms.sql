-- uses: season_names as raw_names, name_forms
SELECT * FROM name_forms
