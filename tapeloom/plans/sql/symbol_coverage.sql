WITH days AS (
    SELECT symbol, traded_at::DATE AS trade_date, 'trades_only' AS origin FROM trades
    UNION SELECT symbol, quoted_at::DATE, 'quotes_only' FROM book_quotes
)
SELECT symbol, trade_date, if(count(*) = 2, 'both', min(origin)) AS coverage,
    symbol IN (SELECT symbol FROM listings) AS is_listed
FROM days GROUP BY symbol, trade_date
