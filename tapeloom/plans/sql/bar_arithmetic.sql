WITH raw AS (
    SELECT symbol, trade_date, (close_px - open_px) / (high_px - low_px) AS body_share,
        CASE WHEN close_px / open_px > 0 THEN ln(close_px / open_px) WHEN close_px / open_px = 0 THEN '-inf' END
            AS log_move,
        tanh(close_px - open_px) AS squashed_move,
        CASE WHEN volume > 0 THEN ln(volume) WHEN volume = 0 THEN '-inf' END AS log_volume,
        floor((close_px - open_px) / 0.25) AS move_steps, close_px - open_px - 0.25 * move_steps AS move_rest,
        if(abs(close_px - trunc(close_px)) = 0.5, 2 * round(close_px / 2), round(close_px)) AS whole_close
    FROM price_archive
)
SELECT symbol, trade_date, nullif(COLUMNS(* EXCLUDE (symbol, trade_date)), 'NaN'::DOUBLE) FROM raw
