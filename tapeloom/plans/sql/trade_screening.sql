SELECT trade_id, symbol, price, coalesce(venue, 'unknown') AS venue,
    CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END AS side_sign,
    CASE WHEN quantity > 0 THEN least(quantity, 10000) END AS capped_quantity,
    CASE WHEN quantity > 0 THEN price * quantity END AS notional, coalesce(notional >= 200000, false) AS is_block
FROM {distinct_trades}
WHERE price > 0 AND isfinite(price) AND side IS DISTINCT FROM 'cross'
    AND NOT coalesce(list_contains(conditions, 'cancelled'), false)
