-- uses: standard_basic, standard_advanced
SELECT b.season, b.name, b.team, b.era, b.whip, a.fip, a.xfip, a.k_percent, a.bb_percent,
    (SELECT count(*) FROM standard_advanced o WHERE o.name = b.name AND o.season = b.season) AS match_count
FROM standard_basic b LEFT JOIN standard_advanced a ON a.name = b.name AND a.season = b.season
