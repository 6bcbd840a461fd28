WITH sized AS (
    SELECT *, avg(price) OVER (PARTITION BY symbol, venue) AS mean,
        count(*) OVER (PARTITION BY symbol, venue, quantity) AS n
    FROM {valid_trades} WHERE venue IS NOT NULL
)
SELECT symbol, venue, count(*) AS n_trades, sum(quantity)::BIGINT AS volume, avg(price) AS mean_px,
    stddev_samp(price) AS std_px, std_px / sqrt(n_trades) AS sem_px, avg(abs(price - mean)) AS mad_px,
    CASE WHEN n_trades > 2 THEN if(min(price) = max(price), 0, skewness(price - mean)) END AS skew_px,
    CASE WHEN n_trades > 3 THEN if(min(price) = max(price), 0, kurtosis(price - mean)) END AS kurt_px,
    first(side ORDER BY traded_at, trade_id) FILTER (side IS NOT NULL) AS first_side,
    last(side ORDER BY traded_at, trade_id) FILTER (side IS NOT NULL) AS last_side,
    first(trade_id ORDER BY price DESC, traded_at, trade_id) AS peak_trade_id, count(DISTINCT quantity) AS n_sizes,
    first(quantity ORDER BY n DESC, quantity) AS usual_size
FROM sized GROUP BY symbol, venue
