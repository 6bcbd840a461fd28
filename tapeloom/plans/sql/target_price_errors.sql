WITH pairs AS (
    SELECT desk, close_px AS y, target_px AS p, y - p AS e FROM analyst_calls
        JOIN price_archive USING (symbol, trade_date)
    WHERE target_px > 0 AND close_px > 0 AND isfinite(target_px) AND isfinite(close_px)
)
SELECT desk, count(*) AS n_calls, avg(abs(e)) AS mae, median(abs(e)) AS median_error, max(abs(e)) AS max_error,
    avg(e * e) AS mse, avg((ln(1 + y) - ln(1 + p)) ** 2) AS msle,
    if(min(y) = max(y), (mse = 0)::INT, 1 - mse / var_pop(y)) AS r2,
    if(min(y) = max(y), (var_pop(e) = 0)::INT, 1 - var_pop(e) / var_pop(y)) AS explained_variance,
    avg(2 * (y * ln(y / p) - e)) AS poisson_deviance, avg(2 * (ln(p / y) + y / p - 1)) AS gamma_deviance
FROM pairs GROUP BY desk
