WITH returns AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, daily_return AS r
    FROM {daily_returns} WHERE isfinite(daily_return)
), months AS (
    SELECT month_start, count(*) AS n_returns, stddev_samp(r) * pow(count(*), -0.2) AS bandwidth
    FROM returns GROUP BY ALL HAVING min(r) < max(r)
)
SELECT month_start, grid_no::INT AS grid_no, n_returns, bandwidth,
    avg(exp(-pow((grid_no * 0.002 - r) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM returns JOIN months USING (month_start), generate_series(-50, 50) AS grid (grid_no)
GROUP BY ALL
