SELECT symbol, trade_date, index_close / lag(index_close) OVER w - 1 AS x, px / lag(px) OVER w - 1 AS y,
    row_number() OVER w AS place
FROM {usable_closes} JOIN market_days USING (trade_date)
WHERE px IS NOT NULL AND index_close > 0 AND isfinite(index_close)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY place > 1
