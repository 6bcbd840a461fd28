SELECT symbol, (trade_date - min(trade_date) OVER (PARTITION BY symbol))::DOUBLE AS x, px AS y
FROM {usable_closes} WHERE px IS NOT NULL
