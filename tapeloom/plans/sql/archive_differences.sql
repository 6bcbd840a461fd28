WITH cells AS (
    SELECT symbol, trade_date, unnest(['open_px', 'high_px', 'low_px', 'close_px', 'volume']) AS field,
        unnest([s.open_px, s.high_px, s.low_px, s.close_px, s.volume]) AS stored_value,
        unnest([u.open_px, u.high_px, u.low_px, u.close_px, u.volume]) AS new_value
    FROM {stored_bars} s JOIN {consolidated_bars} u USING (symbol, trade_date)
)
SELECT *, new_value - stored_value AS difference FROM cells WHERE stored_value IS DISTINCT FROM new_value
