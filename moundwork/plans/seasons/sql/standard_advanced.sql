-- uses: season_name_forms
SELECT clean_name AS name, team, season,
    if(isnan(fip), NULL, fip) AS fip,
    if(isnan(xfip), NULL, xfip) AS xfip,
    if(isnan(k_pct), NULL, k_pct) AS k_percent,
    if(isnan(bb_pct), NULL, bb_pct) AS bb_percent,
    if(isnan(hr_pct), NULL, hr_pct) AS hr_percent,
    if(isnan(babip), NULL, babip) AS babip,
    if(isnan(lob_pct), NULL, lob_pct) AS lob_percent,
    if(isnan(gb_pct), NULL, gb_pct) AS gb_percent,
    if(isnan(fb_pct), NULL, fb_pct) AS fb_percent,
    if(isnan(hr_fb), NULL, hr_fb) AS hr_fb_ratio
FROM season_advanced JOIN season_name_forms ON coalesce(season_advanced.name, '') = raw_name
