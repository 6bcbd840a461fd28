SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (daily_return > 0) AS n_up,
    count(*) FILTER (daily_return < 0) AS n_down, count(*) FILTER (daily_return = 0) AS n_flat,
    count(*) FILTER (daily_return > 0.02::DOUBLE) AS n_movers, avg(daily_return) AS mean_return,
    sum(n_up - n_down) OVER (ORDER BY trade_date)::BIGINT AS advance_line
FROM {daily_returns} WHERE isfinite(daily_return) GROUP BY trade_date
