WITH lines AS (
    SELECT symbol, trade_date, trade_date < lag(trade_date) OVER (PARTITION BY symbol ORDER BY file_name, line_no)
        AS back
    FROM {price_file_ingest}
    WHERE reject_reason IS NULL
), gaps AS (
    SELECT symbol, (trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS gap
    FROM (SELECT DISTINCT symbol, trade_date FROM lines)
), rhythm AS (
    SELECT symbol, first(gap ORDER BY n DESC, gap) AS usual_gap, max(gap) AS longest_gap
    FROM (SELECT symbol, gap, count(gap) AS n FROM gaps GROUP BY ALL) GROUP BY symbol
), spans AS (
    SELECT symbol, list(DISTINCT trade_date) AS dates, count(*) FILTER (back) AS n_backward FROM lines GROUP BY symbol
)
SELECT symbol, len(dates) AS n_days, usual_gap, longest_gap,
    (SELECT count(*) FROM market_days
        WHERE trade_date BETWEEN list_min(dates) AND list_max(dates) AND NOT list_contains(dates, trade_date)
    ) AS n_missing_days,
    n_backward, n_backward = 0 AS in_order
FROM spans JOIN rhythm USING (symbol)
