SELECT halt_id, h.symbol, count(trade_id) AS n_trades,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS volume,
    first(trade_id ORDER BY traded_at, trade_id) AS first_trade_id
FROM halt_periods h
LEFT JOIN {distinct_trades} t ON h.symbol = t.symbol AND traded_at >= starts_at
    AND traded_at < coalesce(ends_at, 'infinity')
GROUP BY halt_id, h.symbol
