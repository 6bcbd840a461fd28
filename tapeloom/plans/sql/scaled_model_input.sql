SELECT symbol, trade_date, row_number() OVER (ORDER BY trade_date, symbol) AS row_no,
    COLUMNS('_long$|_short$|_signal$|_lower_band$'), target,
    coalesce((COLUMNS('_close$|_vol$|_mid_|_std$|_upper_') - min(COLUMNS('_close$|_vol$|_mid_|_std$|_upper_')) OVER ())
        / nullif(max(COLUMNS('_close$|_vol$|_mid_|_std$|_upper_')) OVER ()
            - min(COLUMNS('_close$|_vol$|_mid_|_std$|_upper_')) OVER (), 0), 0),
    if(row_no <= count(*) OVER () * 0.7::DOUBLE, 'train', 'test') AS split
FROM {pooled_trading_signals}
