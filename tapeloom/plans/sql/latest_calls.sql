SELECT * FROM analyst_calls QUALIFY call_id = max(call_id) OVER (PARTITION BY desk, symbol, trade_date)
