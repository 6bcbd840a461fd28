WITH held AS (
    SELECT trade_date, unnest(['crossover', 'vol_trend', 'bollinger']) AS strategy,
        unnest([crossover_signal, vol_trend_signal, bollinger_signal]) AS signal, daily_return
    FROM {trading_signals}
), days AS (
    SELECT strategy, trade_date, count(*) FILTER (signal <> 0) AS n_positions,
        coalesce(avg(signal * daily_return) FILTER (signal <> 0), 0) AS day_return,
        avg((signal * daily_return > 0)::INT) FILTER (signal <> 0) AS hit_rate
    FROM held GROUP BY ALL
)
SELECT *, product(1 + day_return) OVER (PARTITION BY strategy ORDER BY trade_date) AS growth FROM days
