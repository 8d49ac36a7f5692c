-- uses: pitcher_season_totals as totals
WITH paired AS (
    SELECT later.season, later.strikeouts_per_game AS actual,
        later.strikeouts_per_game - earlier.strikeouts_per_game AS miss,
        later.strikeouts_per_game - avg(later.strikeouts_per_game) OVER (PARTITION BY later.season) AS deviation
    FROM totals later JOIN totals earlier ON earlier.name = later.name AND earlier.season = later.season - 1
    WHERE later.strikeouts_per_game IS NOT NULL AND earlier.strikeouts_per_game IS NOT NULL
)
SELECT season, count(*) AS pairs, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - sum(miss * miss) / sum(deviation * deviation) END AS r2
FROM paired
GROUP BY season
