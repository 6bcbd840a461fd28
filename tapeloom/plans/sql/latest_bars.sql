WITH numbered AS (
    SELECT symbol, trade_date, close_px, volume,
        (row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1)::INT AS bar_no,
        (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1)::INT AS bars_back
    FROM {consolidated_bars}
)
SELECT own.symbol, own.trade_date, own.bar_no, own.bars_back, own.close_px, own.volume,
    earliest.close_px AS first_close, month_ago.close_px AS month_ago_close
FROM numbered own
JOIN numbered earliest ON earliest.symbol = own.symbol AND earliest.bar_no = 0
LEFT JOIN numbered month_ago ON month_ago.symbol = own.symbol AND month_ago.bars_back = 20
WHERE own.bars_back < 5
