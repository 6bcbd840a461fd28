WITH stacked AS (
    SELECT 'trade' AS kind, trade_id AS event_id, traded_at AS event_at, symbol, nullif(price, 'NaN') AS price
    FROM {distinct_trades}
    UNION ALL BY NAME
    SELECT 'quote' AS kind, quote_id AS event_id, quoted_at AS event_at, symbol, nullif(bid_px, 'NaN') AS bid_px,
        nullif(ask_px, 'NaN') AS ask_px
    FROM book_quotes
)
SELECT kind, event_id, row_number() OVER (ORDER BY event_at, symbol, price DESC NULLS LAST, kind, event_id) - 1
    AS tape_no,
    event_at, symbol, dense_rank() OVER (ORDER BY symbol) - 1 AS symbol_code, price, bid_px, ask_px
FROM stacked
