-- Reads "sequenced": the daily returns with a "series" key. Rows more than 90 slow half-lives back weigh nothing.
WITH numbered AS (
    SELECT series, symbol, trade_date, CASE WHEN isfinite(daily_return) THEN daily_return END AS r FROM sequenced
), pasts AS (
    SELECT *, list_reverse(list(r) OVER (w ROWS 900 PRECEDING)) AS past,
        CASE WHEN count(r) OVER (w ROWS 19 PRECEDING) = 20 THEN avg(r) OVER (w ROWS 19 PRECEDING) END AS mid
    FROM numbered
    WINDOW w AS (PARTITION BY series ORDER BY trade_date, symbol)
), weights AS (
    SELECT *, CASE WHEN mid IS NOT NULL THEN list_stddev_samp(past[:20]) END AS std,
        list_transform(past, lambda x, k: {'x': x, 'w': 0 * x + pow(2, 1 - k)}) AS fast,
        list_transform(past, lambda x, k: {'x': x, 'w': 0 * x + pow(2, (1 - k) / 10)}) AS slow
    FROM pasts
), means AS (
    SELECT *, list_sum([p.w FOR p IN fast]) AS fast_weight, list_sum([p.w FOR p IN slow]) AS slow_weight,
        list_sum([p.w * p.x FOR p IN fast]) / fast_weight AS fast_close,
        list_sum([p.w * p.x FOR p IN slow]) / slow_weight AS slow_close
    FROM weights
), levels AS (
    SELECT series, symbol, trade_date, r, mid, std, fast_close, slow_close,
        CASE WHEN list_count(past) > 1 THEN sqrt(list_sum([p.w * (p.x - fast_close) ** 2 FOR p IN fast]) / fast_weight
            / (1 - list_sum([p.w * p.w FOR p IN fast]) / fast_weight ** 2)) END AS fast_vol,
        CASE WHEN list_count(past) > 1 THEN sqrt(list_sum([p.w * (p.x - slow_close) ** 2 FOR p IN slow]) / slow_weight
            / (1 - list_sum([p.w * p.w FOR p IN slow]) / slow_weight ** 2)) END AS slow_vol
    FROM means
), held AS (
    SELECT *,
        if(fast_close - slow_close >= 1e-12, 1, 0)::DOUBLE AS crossover_long,
        if(slow_close - fast_close >= 1e-12, -1, 0)::DOUBLE AS crossover_short,
        if(slow_vol - fast_vol >= 1e-12, 1, 0)::DOUBLE AS vol_trend_long,
        if(fast_vol - slow_vol >= 1e-12, -1, 0)::DOUBLE AS vol_trend_short,
        if(mid - std - r >= 1e-12, 1, 0)::DOUBLE AS bollinger_long,
        if(r - (mid + std) >= 1e-12, -1, 0)::DOUBLE AS bollinger_short
    FROM levels
)
SELECT symbol, trade_date, r AS daily_return, fast_close, slow_close, crossover_long, crossover_short,
    lag(crossover_long + crossover_short) OVER w AS crossover_signal,
    fast_vol, slow_vol, vol_trend_long, vol_trend_short,
    lag(vol_trend_long + vol_trend_short) OVER w AS vol_trend_signal,
    mid AS bollinger_mid_band, std AS bollinger_std, mid + std AS bollinger_upper_band,
    mid - std AS bollinger_lower_band, bollinger_long, bollinger_short,
    lag(bollinger_long + bollinger_short) OVER w AS bollinger_signal, (r > 0.02)::INT AS target
FROM held
WINDOW w AS (PARTITION BY series ORDER BY trade_date, symbol)
QUALIFY mid IS NOT NULL AND crossover_signal IS NOT NULL
