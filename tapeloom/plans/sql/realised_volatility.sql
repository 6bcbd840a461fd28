WITH mids AS (
    SELECT symbol, quoted_at, quote_id, (bid_px + ask_px) / 2 AS mid,
        timezone('America/New_York', timezone('UTC', quoted_at)) AS local_at
    FROM book_quotes WHERE isfinite(bid_px) AND isfinite(ask_px) AND bid_px > 0 AND ask_px > 0
), ends AS (
    SELECT DISTINCT symbol, local_at::DATE AS day, local_at::DATE + to_minutes(570 + 65 * step) AS interval_end
    FROM mids, range(1, 7) AS steps (step) WHERE local_at::TIME <= TIME '16:00:00'
), sampled AS (
    SELECT ends.symbol, day, interval_end, count(*) FILTER (local_at > interval_end - to_minutes(65)) AS n_quotes,
        last(mid ORDER BY quoted_at, quote_id) AS mid_px,
        last(mid ORDER BY quoted_at, quote_id) FILTER (local_at <= interval_end - to_minutes(65)) AS opening
    FROM ends LEFT JOIN mids ON mids.symbol = ends.symbol AND local_at::DATE = day AND local_at <= interval_end
    GROUP BY ALL
)
SELECT symbol, interval_end, n_quotes, mid_px, ln(mid_px / opening) AS log_return,
    sqrt(sum(log_return * log_return) OVER (PARTITION BY symbol, day ORDER BY interval_end)) AS realised_vol
FROM sampled
