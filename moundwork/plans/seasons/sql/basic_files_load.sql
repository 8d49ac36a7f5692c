-- uses: stat_file_records as raw_names, name_forms
SELECT file_name, line_no, clean_name AS name, texts['tm'] AS team, numbers['age'] AS age, wholes['w'] AS wins,
    wholes['l'] AS losses, numbers['era'] AS era, wholes['g'] AS games, wholes['gs'] AS games_started,
    wholes['sv'] AS saves, numbers['ip'] AS innings_pitched, wholes['h'] AS hits_allowed,
    wholes['r'] AS runs_allowed, wholes['er'] AS earned_runs, wholes['hr'] AS home_runs_allowed,
    wholes['bb'] AS walks, wholes['so'] AS strikeouts, numbers['whip'] AS whip,
    coalesce(numbers['h9'], numbers['h/9']) AS hits_per_9, coalesce(numbers['hr9'], numbers['hr/9']) AS hr_per_9,
    coalesce(numbers['bb9'], numbers['bb/9']) AS bb_per_9, coalesce(numbers['so9'], numbers['so/9']) AS k_per_9,
    try_cast(split_part(file_name, '_', 2) AS INTEGER) AS season,
    ('0x' || md5(clean_name)[1:15])::BIGINT % 1000000 AS pitcher_id
FROM raw_names JOIN name_forms ON coalesce(raw_names.name, '') = raw_name
WHERE regexp_full_match(file_name, 'basic_\d{4}_.*\.csv') AND map_contains(texts, 'name')
