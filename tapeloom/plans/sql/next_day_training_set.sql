WITH following AS (
    SELECT symbol, trade_date, lead(CASE WHEN isfinite(daily_return) THEN daily_return END) OVER w AS next_return,
        lead(trade_date) OVER w AS next_date
    FROM {daily_returns}
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), labelled AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY trade_date) = 7 * count(*) OVER () // 10 + 1 AS is_cut
    FROM {trading_signals} JOIN following USING (symbol, trade_date)
), split AS (
    SELECT *, (SELECT trade_date FROM labelled WHERE is_cut) AS cut,
        CASE WHEN next_return IS NOT NULL AND next_date < (SELECT trade_date FROM labelled WHERE is_cut) THEN 1 END
            AS fit
    FROM labelled
)
SELECT symbol, trade_date, COLUMNS('_long$|_short$'), crossover_long + crossover_short AS crossover_signal,
    vol_trend_long + vol_trend_short AS vol_trend_signal, bollinger_long + bollinger_short AS bollinger_signal,
    (COLUMNS('_close$|_vol$|_band$|_std$') - min(COLUMNS('_close$|_vol$|_band$|_std$') * fit) OVER ())
        / coalesce(nullif(max(COLUMNS('_close$|_vol$|_band$|_std$') * fit) OVER ()
            - min(COLUMNS('_close$|_vol$|_band$|_std$') * fit) OVER (), 0), 1),
    next_return, (next_return > 0.02)::INT AS target,
    CASE WHEN trade_date >= cut THEN 'test' WHEN fit = 1 THEN 'train' ELSE 'purged' END AS split
FROM split
