WITH placed AS (SELECT *, date_trunc('hour', traded_at) AS bar_start FROM {valid_trades}),
hours AS (
    SELECT symbol, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 1 HOUR)) AS bar_start
    FROM placed GROUP BY symbol, traded_at::DATE
)
SELECT symbol, bar_start, first(price ORDER BY traded_at, trade_id) AS open_px, max(price) AS high_px,
    min(price) AS low_px, last(price ORDER BY traded_at, trade_id) AS close_px,
    coalesce(sum(quantity), 0)::BIGINT AS volume, count(price) AS n_trades,
    sum(price * quantity) / sum(quantity) AS vwap
FROM hours LEFT JOIN placed USING (symbol, bar_start)
GROUP BY symbol, bar_start
