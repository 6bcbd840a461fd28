SELECT symbol, trade_date, CASE WHEN close_px > 0 AND isfinite(close_px) THEN close_px END AS px, volume
FROM price_archive
