-- uses: attributed_rows
WITH counts AS (
    SELECT strftime(game_date, '%Y-%m') AS period, pitcher, count(*) AS estimated_pitches
    FROM attributed_rows
    GROUP BY ALL
)
SELECT *, (sum(estimated_pitches) OVER (PARTITION BY period))::BIGINT AS period_rows
FROM counts
QUALIFY estimated_pitches * 200 > period_rows
