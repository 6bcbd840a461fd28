SELECT DISTINCT * FROM trades
