-- uses: standard_basic, standard_advanced
-- 2021 and 2024 are the lowest seasons of the two runs, so they have no previous season.
SELECT b.season, count(*) AS row_count,
    count(*) FILTER (b.season IN (2021, 2024) OR b.season - 1 NOT IN (SELECT season FROM season_basic))
        AS null_prev_era_rows,
    count(*) FILTER (isinf(b.era)) AS infinite_era_rows,
    sum(coalesce(b.strikeouts, 0))::BIGINT AS strikeouts
FROM standard_basic b
LEFT JOIN standard_advanced a ON a.name = b.name AND a.team IS NOT DISTINCT FROM b.team AND a.season = b.season
LEFT JOIN (SELECT * FROM standard_basic WHERE season NOT IN (2020, 2023)) p
    ON p.name = b.name AND p.team IS NOT DISTINCT FROM b.team AND p.season = b.season - 1
WHERE b.season BETWEEN 2021 AND 2026
GROUP BY b.season
