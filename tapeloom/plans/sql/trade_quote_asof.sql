WITH quotes AS (SELECT * FROM book_quotes WHERE bid_px > 0 AND ask_px > 0 AND isfinite(bid_px) AND isfinite(ask_px)),
lasts AS (SELECT * FROM quotes QUALIFY quote_id = max(quote_id) OVER (PARTITION BY symbol, quoted_at)),
firsts AS (SELECT * FROM quotes QUALIFY quote_id = min(quote_id) OVER (PARTITION BY symbol, quoted_at)),
matched AS (
    SELECT trade_id, price, traded_at, CASE WHEN p.quoted_at >= traded_at - INTERVAL 1 HOUR THEN p END AS earlier,
        CASE WHEN n.quoted_at <= traded_at + INTERVAL 1 HOUR THEN n END AS later
    FROM {distinct_trades} t
    ASOF LEFT JOIN lasts p ON t.symbol = p.symbol AND traded_at >= p.quoted_at
    ASOF LEFT JOIN firsts n ON t.symbol = n.symbol AND traded_at <= n.quoted_at
)
SELECT trade_id, earlier.quote_id AS prev_quote_id, later.quote_id AS next_quote_id,
    if(later.quoted_at - traded_at < traded_at - earlier.quoted_at, next_quote_id,
    coalesce(prev_quote_id, next_quote_id))
        AS nearest_quote_id,
    earlier.bid_px AS bid_px, earlier.ask_px AS ask_px,
    CASE WHEN isfinite(price) THEN abs(2 * price - (earlier.bid_px + earlier.ask_px)) END AS effective_spread
FROM matched
