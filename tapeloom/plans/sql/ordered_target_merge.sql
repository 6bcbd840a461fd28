WITH closes AS (SELECT * FROM {usable_closes} WHERE px IS NOT NULL),
targets AS (
    SELECT * FROM analyst_calls WHERE target_px > 0 AND isfinite(target_px)
    QUALIFY call_id = max(call_id) OVER (PARTITION BY symbol, trade_date)
), days AS (SELECT symbol, trade_date FROM closes UNION SELECT symbol, trade_date FROM targets)
SELECT d.symbol, d.trade_date, px AS close_px, target_px, desk,
    CASE WHEN c.trade_date = t.trade_date THEN 'both' WHEN c.trade_date = d.trade_date THEN 'left'
        ELSE 'right' END AS source
FROM days d
ASOF LEFT JOIN closes c ON d.symbol = c.symbol AND d.trade_date >= c.trade_date
ASOF LEFT JOIN targets t ON d.symbol = t.symbol AND d.trade_date >= t.trade_date
