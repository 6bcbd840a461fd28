SELECT factor, count(snapshot_id) FILTER (cell IS NULL OR isnan(cell)) AS n_missing,
    count(*) FILTER (isinf(cell)) AS n_infinite,
    count(x) AS n_values, count(DISTINCT x) AS n_distinct, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM unnest(['f_value', 'f_growth', 'f_quality', 'f_momentum', 'f_size', 'f_leverage']) AS factors (factor)
LEFT JOIN {factor_cells} USING (factor)
GROUP BY factor
