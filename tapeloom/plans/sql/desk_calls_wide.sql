SELECT symbol, trade_date, max(p) FILTER (desk = 'aspen') AS aspen, max(p) FILTER (desk = 'basalt') AS basalt,
    max(p) FILTER (desk = 'comet') AS comet, max(p) FILTER (desk = 'drift') AS drift,
    max(p) FILTER (desk = 'egret') AS egret, count(*)::INT AS n_desks
FROM (SELECT *, nullif(prob_up, 'NaN') AS p FROM {latest_calls})
WHERE desk IN ('aspen', 'basalt', 'comet', 'drift', 'egret')
GROUP BY symbol, trade_date
