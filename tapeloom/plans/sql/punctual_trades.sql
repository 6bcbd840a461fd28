SELECT * FROM {valid_trades} WHERE received_at BETWEEN traded_at AND traded_at + INTERVAL 10 MINUTE
