WITH days AS (SELECT *, trade_date + ((12 - isodow(trade_date)) % 7)::INT AS week_end FROM {consolidated_bars}),
weeks AS (
    SELECT symbol, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM days GROUP BY symbol
)
SELECT symbol, week_end, arg_min(open_px, trade_date) AS open_px, max(high_px) AS high_px, min(low_px) AS low_px,
    arg_max(close_px, trade_date) AS close_px, coalesce(sum(volume), 0)::BIGINT AS volume,
    count(trade_date)::INT AS n_days
FROM weeks LEFT JOIN days USING (symbol, week_end)
GROUP BY symbol, week_end
