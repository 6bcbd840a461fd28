WITH filled AS (
    SELECT *, last_value(px IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS held FROM {usable_closes}
)
SELECT symbol, trade_date, px - lag(px) OVER w AS change_1, held / lag(held, 5) OVER w - 1 AS return_5,
    (0 * volume + sum(volume) OVER w)::BIGINT AS running_volume, 0 * px + max(px) OVER w AS peak_px,
    0 * px + min(px) OVER w AS trough_px, px / max(px) OVER w - 1 AS drawdown, avg(px) OVER w AS mean_so_far,
    stddev_samp(px) OVER w AS std_so_far
FROM filled
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
