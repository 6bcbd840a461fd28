WITH returns AS (
    SELECT symbol, sector, trade_date, daily_return AS r
    FROM {daily_returns} JOIN listings USING (symbol) WHERE isfinite(daily_return)
), pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS n_days, corr(a.r, b.r) AS correlation
    FROM returns a JOIN returns b USING (sector, trade_date)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer_symbol)::INT
    AS peer_rank,
    peer_symbol, n_days, correlation
FROM pairs QUALIFY peer_rank <= 5
