WITH points AS (SELECT * FROM {closes_by_elapsed_days}),
slopes AS (SELECT symbol, a.x, (b.y - a.y) / (b.x - a.x) AS slope FROM points a JOIN points b USING (symbol)
    WHERE a.x <> b.x),
theil AS (SELECT symbol, median(slope) AS theil_slope FROM slopes GROUP BY ALL),
siegel AS (
    SELECT symbol, median(slope) AS siegel_slope
    FROM (SELECT symbol, x, median(slope) AS slope FROM slopes GROUP BY ALL) GROUP BY ALL
)
SELECT symbol, count(*) AS n_days, theil_slope, median(y) - theil_slope * median(x) AS theil_intercept, siegel_slope,
    median(y - siegel_slope * x) AS siegel_intercept
FROM points JOIN theil USING (symbol) JOIN siegel USING (symbol)
GROUP BY symbol, theil_slope, siegel_slope
