WITH pairs AS (SELECT * FROM {returns_beside_index}),
past AS (
    SELECT symbol, a.trade_date, b.x, b.y, a.place - b.place < 20 AS is_recent, pow(2, (b.place - a.place) / 10) AS w
    FROM pairs a JOIN pairs b USING (symbol) WHERE b.place <= a.place
), centred AS (
    SELECT *, x - sum(w * x) OVER d / sum(w) OVER d AS dx, y - sum(w * y) OVER d / sum(w) OVER d AS dy
    FROM past WINDOW d AS (PARTITION BY symbol, trade_date)
), sums AS (
    SELECT symbol, trade_date, count(*) AS n, CASE WHEN n >= 20 THEN covar_samp(x, y) FILTER (is_recent) END AS cov_20,
        var_samp(x) FILTER (is_recent) AS var_x, var_samp(y) FILTER (is_recent) AS var_y,
        sum(w * dx * dy) / sum(w) AS xy, sum(w * dx * dx) / sum(w) AS xx, sum(w * dy * dy) / sum(w) AS yy,
        1 - sum(w * w) / sum(w) ** 2 AS correction
    FROM centred GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, cov_20, CASE WHEN least(var_x, var_y) >= 1e-14 THEN cov_20 / sqrt(var_x * var_y) END
    AS corr_20,
    CASE WHEN var_x >= 1e-14 THEN cov_20 / var_x END AS beta_20, CASE WHEN n > 1 THEN xy / correction END AS ew_cov,
    CASE WHEN least(xx, yy) >= 1e-14 THEN xy / sqrt(xx * yy) END AS ew_corr
FROM sums
