WITH points AS (
    SELECT symbol, quoted_at::DATE AS quote_date, epoch_us(quoted_at) AS clock,
        arg_max(ask_px - bid_px, quote_id) AS spread
    FROM book_quotes WHERE bid_px > 0 AND ask_px > 0 AND isfinite(bid_px) AND isfinite(ask_px) GROUP BY ALL
), strips AS (
    SELECT *, (clock - lag(clock) OVER w) / 1e6 * (spread + lag(spread) OVER w) / 2 AS strip
    FROM points WINDOW w AS (PARTITION BY symbol, quote_date ORDER BY clock)
)
SELECT symbol, quote_date, count(*) AS n_quotes, (max(clock) - min(clock)) / 1e6 AS span_seconds,
    coalesce(sum(strip), 0) AS spread_area, spread_area / nullif(span_seconds, 0) AS mean_spread
FROM strips GROUP BY symbol, quote_date
