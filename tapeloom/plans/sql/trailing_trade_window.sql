SELECT a.trade_id, count(*) FILTER (b.traded_at > a.since) AS n_trades_5m,
    (sum(b.quantity) FILTER (b.traded_at > a.since))::BIGINT AS volume_5m,
    sum(b.price * b.quantity) FILTER (b.traded_at > a.since) / volume_5m AS vwap_5m,
    max(b.price) FILTER (b.traded_at > a.since) AS high_5m,
    weighted_avg(b.price, pow(2, (epoch_us(b.traded_at) - epoch_us(a.traded_at)) / 1800e6)) AS decayed_px
FROM (SELECT *, traded_at - INTERVAL 5 MINUTE AS since FROM {valid_trades}) a
JOIN {valid_trades} b ON a.symbol = b.symbol
    AND (b.traded_at < a.traded_at OR b.traded_at = a.traded_at AND b.trade_id <= a.trade_id)
GROUP BY a.trade_id
