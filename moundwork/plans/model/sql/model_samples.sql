-- uses: usable_season_rows as usable
SELECT season, raw_name, team, games,
    if(isinf(u.age), (SELECT median(age) FROM usable WHERE isfinite(age)), u.age) AS age,
    if(isinf(u.era), (SELECT median(era) FROM usable WHERE isfinite(era)), u.era) AS era,
    if(isinf(u.whip), (SELECT median(whip) FROM usable WHERE isfinite(whip)), u.whip) AS whip,
    target, isinf(u.age) OR isinf(u.era) OR isinf(u.whip) AS imputed
FROM usable u
