WITH figures AS (
    SELECT so / g AS target,
        unnest(['age', 'w', 'l', 'era', 'gs', 'sv', 'ip', 'h', 'r', 'er', 'hr', 'bb', 'whip',
            'h9', 'hr9', 'bb9', 'so9']) AS feature,
        unnest([age, w, l, era, gs, sv, ip, h, r, er, hr, bb, whip, h9, hr9, bb9, so9]) AS figure
    FROM season_basic
    WHERE so IS NOT NULL AND g <> 0
)
SELECT feature,
    count(*) FILTER (figure IS NULL OR isnan(figure)) AS missing_rows,
    count(*) FILTER (isinf(figure)) AS infinite_rows,
    count(*) FILTER (isfinite(figure)) AS finite_rows,
    nullif(corr(figure, target) FILTER (isfinite(figure)), 'nan') AS correlation
FROM figures
GROUP BY feature
