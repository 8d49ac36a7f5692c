-- uses: standard_basic
SELECT b.season, b.name, b.team, b.era, b.whip, p.season IS NOT NULL AS has_previous,
    p.era AS prev_era, p.whip AS prev_whip
FROM standard_basic b
LEFT JOIN (SELECT * FROM standard_basic WHERE season >= 2021) p
    ON p.name = b.name AND p.team IS NOT DISTINCT FROM b.team AND p.season = b.season - 1
WHERE b.season IN (2021, 2023, 2025)
