SELECT symbol, trade_date, nullif(COLUMNS('.*_px'), 'NaN'::DOUBLE) AS '\0', volume FROM price_archive
