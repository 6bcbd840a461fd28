WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
        arg_max(close_px, trade_date) / arg_min(close_px, trade_date) - 1 AS stock_return,
        arg_max(index_close, trade_date) / arg_min(index_close, trade_date) - 1 AS index_return
    FROM {consolidated_bars} JOIN market_days USING (trade_date)
    WHERE close_px > 0 AND index_close > 0 AND isfinite(index_close)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT *, stock_return - index_return AS excess_return, excess_return > 0 AS outperformed,
    row_number() OVER (PARTITION BY month_start ORDER BY excess_return DESC, symbol) AS month_rank
FROM months
