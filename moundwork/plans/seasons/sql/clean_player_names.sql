-- uses: season_names, season_name_forms
SELECT raw_name, clean_name, count(*) AS row_count
FROM season_names JOIN season_name_forms ON coalesce(name, '') = raw_name
GROUP BY ALL
