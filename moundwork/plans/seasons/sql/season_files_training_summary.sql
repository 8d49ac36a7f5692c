-- uses: basic_files_load as basic, advanced_files_load as advanced
-- A line of an advanced file without a team column matches on any team.
SELECT b.season, count(*) AS row_count,
    count(*) FILTER (b.season = 2015 OR b.season - 1 NOT IN (SELECT season FROM basic)) AS null_prev_era_rows,
    count(*) FILTER (isinf(b.era)) AS infinite_era_rows,
    sum(coalesce(b.strikeouts, 0))::BIGINT AS strikeouts
FROM basic b
LEFT JOIN advanced a
    ON a.name = b.name AND a.season = b.season AND (NOT a.has_team OR a.team IS NOT DISTINCT FROM b.team)
LEFT JOIN (SELECT * FROM basic WHERE season >= 2015) p
    ON p.name = b.name AND p.team IS NOT DISTINCT FROM b.team AND p.season = b.season - 1
WHERE b.season BETWEEN 2015 AND 2019
GROUP BY b.season
