SELECT file_format, traded_at::DATE AS trade_date, coalesce(nullif(venue, ''), 'unknown') AS venue,
    count(*) AS n_trades,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, min(traded_at) AS first_at, max(traded_at) AS last_at,
    coalesce(sum(len(conditions)), 0)::BIGINT AS n_conditions
FROM {distinct_trades}, (VALUES ('parquet'), ('orc')) AS formats (file_format)
GROUP BY 1, 2, 3
