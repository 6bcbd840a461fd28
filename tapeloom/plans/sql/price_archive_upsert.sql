WITH merged AS (
    SELECT symbol, trade_date, coalesce(u.open_px, s.open_px) AS open_px, coalesce(u.high_px, s.high_px) AS high_px,
        coalesce(u.low_px, s.low_px) AS low_px, coalesce(u.close_px, s.close_px) AS close_px,
        coalesce(u.volume, s.volume) AS volume,
        s.symbol IS NULL AS is_new, (s.open_px, s.high_px, s.low_px, s.close_px, s.volume) AS was
    FROM {stored_bars} s FULL JOIN {consolidated_bars} u USING (symbol, trade_date)
)
SELECT * EXCLUDE (is_new, was),
    CASE WHEN is_new THEN 'inserted'
        WHEN (open_px, high_px, low_px, close_px, volume) IS DISTINCT FROM was THEN 'updated' ELSE 'kept' END AS action
FROM merged
