WITH ranked AS (
    SELECT direction, trade_date, symbol, daily_return, rank() OVER (w ORDER BY sign * daily_return) AS min_rank,
        dense_rank() OVER (w ORDER BY sign * daily_return) AS dense_rank,
        row_number() OVER (w ORDER BY sign * daily_return, symbol) AS first_rank, count(*) OVER w AS n
    FROM {daily_returns}, (VALUES ('up', -1), ('down', 1)) AS directions (direction, sign)
    WHERE isfinite(daily_return)
    WINDOW w AS (PARTITION BY direction, trade_date)
)
SELECT * EXCLUDE (n), avg(first_rank) OVER (PARTITION BY direction, trade_date, min_rank) AS average_rank,
    average_rank / n AS rank_share
FROM ranked WHERE min_rank <= 10
