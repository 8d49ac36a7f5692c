-- uses: standard_basic, standard_advanced
WITH basic AS (
    SELECT *,
        CASE WHEN season IN (SELECT season FROM season_advanced) THEN 0 END AS no_advanced,
        CASE WHEN season > 2021 AND season - 1 IN (SELECT season FROM season_basic) THEN 0 END AS no_previous
    FROM standard_basic
    WHERE season BETWEEN 2021 AND 2025
)
SELECT b.name, coalesce(b.team, '0') AS team, coalesce(b.age, 0) AS age, coalesce(b.wins, 0) AS wins,
    coalesce(b.losses, 0) AS losses, coalesce(b.era, 0) AS era, coalesce(b.games, 0) AS games,
    coalesce(b.games_started, 0) AS games_started, coalesce(b.saves, 0) AS saves,
    coalesce(b.innings_pitched, 0) AS innings_pitched, coalesce(b.hits_allowed, 0) AS hits_allowed,
    coalesce(b.runs_allowed, 0) AS runs_allowed, coalesce(b.earned_runs, 0) AS earned_runs,
    coalesce(b.home_runs_allowed, 0) AS home_runs_allowed, coalesce(b.walks, 0) AS walks,
    coalesce(b.strikeouts, 0) AS strikeouts, coalesce(b.whip, 0) AS whip,
    coalesce(nullif(b.hits_allowed / b.innings_pitched * 9, 'nan'), 0) AS hits_per_9,
    coalesce(b.hr_per_9, 0) AS hr_per_9, coalesce(b.bb_per_9, 0) AS bb_per_9, coalesce(b.k_per_9, 0) AS k_per_9,
    b.season, b.pitcher_id,
    coalesce(fip, no_advanced) AS fip, coalesce(xfip, no_advanced) AS xfip,
    coalesce(k_percent, no_advanced) AS k_percent, coalesce(bb_percent, no_advanced) AS bb_percent,
    coalesce(hr_percent, no_advanced) AS hr_percent, coalesce(babip, no_advanced) AS babip,
    coalesce(lob_percent, no_advanced) AS lob_percent, coalesce(gb_percent, no_advanced) AS gb_percent,
    coalesce(fb_percent, no_advanced) AS fb_percent, coalesce(hr_fb_ratio, no_advanced) AS hr_fb_ratio,
    coalesce(p.era, no_previous) AS prev_era, coalesce(p.whip, no_previous) AS prev_whip,
    coalesce(b.strikeouts / if(b.innings_pitched = 0, 1, b.innings_pitched), 0) AS strikeout_rate,
    coalesce(b.walks / if(b.innings_pitched = 0, 1, b.innings_pitched), 0) AS walk_rate,
    coalesce(b.strikeouts / if(b.walks = 0, 1, b.walks), 0) AS k_bb_ratio,
    coalesce(nullif(b.runs_allowed / b.innings_pitched * 9, 'nan'), 0) AS runs_per_9,
    b.season AS season_year, coalesce(b.season - b.age, 18) AS years_experience
FROM basic b
LEFT JOIN standard_advanced a ON a.name = b.name AND a.team IS NOT DISTINCT FROM b.team AND a.season = b.season
LEFT JOIN (SELECT * FROM standard_basic WHERE season >= 2021) p
    ON p.name = b.name AND p.team IS NOT DISTINCT FROM b.team AND p.season = b.season - 1
