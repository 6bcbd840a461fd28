WITH filled AS (
    SELECT symbol, trade_date, last_value(close_px IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS px
    FROM {consolidated_bars}
)
SELECT symbol, trade_date, px / lag(px) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM filled
QUALIFY NOT isnan(daily_return)
