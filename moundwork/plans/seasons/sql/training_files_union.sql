-- uses: stat_file_records
SELECT file_name, line_no, name, texts['team'] AS team, wholes['season'] AS season, numbers['age'] AS age,
    wholes['wins'] AS wins, wholes['losses'] AS losses, numbers['era'] AS era, wholes['games'] AS games,
    numbers['innings_pitched'] AS innings_pitched, wholes['walks'] AS walks, wholes['strikeouts'] AS strikeouts,
    numbers['whip'] AS whip, numbers['fip'] AS fip
FROM stat_file_records
WHERE regexp_full_match(file_name, 'pitcher_training_data_.*\.csv')
