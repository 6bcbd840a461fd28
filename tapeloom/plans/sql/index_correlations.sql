WITH pairs AS (
    SELECT *, lag(y) OVER (PARTITION BY symbol ORDER BY place) AS y_before,
        rank() OVER (PARTITION BY symbol ORDER BY x) + count(*) OVER (PARTITION BY symbol, x) / 2 AS x_rank,
        rank() OVER (PARTITION BY symbol ORDER BY y) + count(*) OVER (PARTITION BY symbol, y) / 2 AS y_rank
    FROM {returns_beside_index}
), concordance AS (
    SELECT symbol, sum(sign(a.x - b.x) * sign(a.y - b.y)) / sqrt(count_if(a.x <> b.x) * count_if(a.y <> b.y)) AS tau
    FROM pairs a JOIN pairs b USING (symbol) GROUP BY symbol
)
SELECT symbol, count(*) AS n_pairs, covar_samp(x, y) AS covariance, nullif(corr(x, y), 'NaN') AS pearson,
    nullif(corr(x_rank, y_rank), 'NaN') AS spearman, nullif(any_value(tau), 'NaN') AS kendall,
    nullif(corr(y, y_before), 'NaN') AS autocorrelation
FROM pairs JOIN concordance USING (symbol)
GROUP BY symbol HAVING count(*) >= 3
