-- uses: season_name_forms
SELECT clean_name AS name, tm AS team, w AS wins, l AS losses, g AS games, gs AS games_started, sv AS saves,
    h AS hits_allowed, r AS runs_allowed, er AS earned_runs, hr AS home_runs_allowed, bb AS walks, so AS strikeouts,
    if(isnan(age), NULL, age) AS age,
    if(isnan(era), NULL, era) AS era,
    if(isnan(ip), NULL, ip) AS innings_pitched,
    if(isnan(whip), NULL, whip) AS whip,
    if(isnan(hr9), NULL, hr9) AS hr_per_9,
    if(isnan(bb9), NULL, bb9) AS bb_per_9,
    if(isnan(so9), NULL, so9) AS k_per_9,
    season, ('0x' || md5(clean_name)[1:15])::BIGINT % 1000000 AS pitcher_id
FROM season_basic JOIN season_name_forms ON coalesce(season_basic.name, '') = raw_name
