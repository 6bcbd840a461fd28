SELECT DISTINCT * FROM trades WHERE price > 0 AND isfinite(price) AND quantity > 0
