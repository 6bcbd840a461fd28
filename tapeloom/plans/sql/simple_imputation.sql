WITH past AS (
    SELECT factor, x, count(*) OVER (PARTITION BY factor, x) AS n FROM {factor_cells}
    WHERE year(as_of) < 2020 AND x IS NOT NULL
), fitted AS (SELECT factor, avg(x) AS mean, median(x) AS middle, first(x ORDER BY n DESC, x) AS usual FROM past
    GROUP BY ALL)
SELECT snapshot_id, factor, x IS NULL AS was_missing, coalesce(x, mean) AS mean_filled,
    coalesce(x, middle) AS median_filled,
    coalesce(x, usual) AS mode_filled
FROM {factor_cells} JOIN fitted USING (factor)
