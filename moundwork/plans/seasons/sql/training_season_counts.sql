-- uses: season_training_build
SELECT season, count(*) AS row_count FROM season_training_build GROUP BY season
