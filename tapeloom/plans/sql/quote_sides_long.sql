WITH sides AS (
    SELECT quote_id, unnest(['bid', 'ask']) AS side, symbol, quoted_at,
        unnest([nullif(bid_px, 'NaN'), nullif(ask_px, 'NaN')]) AS px, unnest([bid_qty, ask_qty]) AS qty
    FROM book_quotes
)
SELECT * FROM sides WHERE px IS NOT NULL OR qty IS NOT NULL
