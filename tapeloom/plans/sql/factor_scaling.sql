WITH fitted AS (
    SELECT factor, min(x) AS low, max(x) - min(x) AS width, max(abs(x)) AS reach, avg(x) AS mean,
        stddev_pop(x) AS deviation,
        median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS box
    FROM {factor_cells} WHERE year(as_of) < 2020 GROUP BY factor
)
SELECT snapshot_id, factor, (x - low) / if(width = 0, 1, width) AS min_max, x / if(reach = 0, 1, reach) AS max_abs,
    (x - mean) / if(deviation = 0, 1, deviation) AS standard, (x - middle) / if(box = 0, 1, box) AS robust
FROM {factor_cells} LEFT JOIN fitted USING (factor)
