SELECT symbol, trade_date, open_px, high_px, low_px, close_px, volume, file_name, line_no,
    count(*) OVER (PARTITION BY symbol, trade_date) AS n_lines
FROM {price_file_ingest}
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC) = 1
