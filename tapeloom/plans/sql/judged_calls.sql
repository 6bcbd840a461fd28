SELECT call_id, desk, symbol, trade_date, prob_up, (close_px / open_px - 1 > 0.02)::INT AS truth
FROM analyst_calls JOIN price_archive USING (symbol, trade_date)
WHERE prob_up BETWEEN 0 AND 1 AND open_px > 0 AND close_px > 0 AND isfinite(open_px) AND isfinite(close_px)
