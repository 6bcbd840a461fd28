WITH changed AS (
    SELECT symbol, min(trade_date) AS since
    FROM {price_file_ingest}
    WHERE reject_reason IS NULL AND file_name[8:15] = (SELECT max(file_name[8:15]) FROM price_lines)
    GROUP BY symbol
)
SELECT s.*, coalesce(trade_date >= since, false) AS refreshed FROM {trading_signals} s LEFT JOIN changed USING (symbol)
