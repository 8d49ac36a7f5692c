-- uses: usable_season_rows, model_samples
WITH given AS (UNPIVOT usable_season_rows ON age, era, whip, target INTO NAME variable VALUE figure),
replaced AS (UNPIVOT model_samples ON age, era, whip, target INTO NAME variable VALUE figure)
SELECT variable, count(*) AS sample_count,
    (SELECT count(*) FROM given g WHERE g.variable = r.variable AND isinf(g.figure)) AS imputed_count,
    avg(figure) AS mean_value, median(figure) AS median_value, min(figure) AS min_value, max(figure) AS max_value
FROM replaced r
GROUP BY variable
