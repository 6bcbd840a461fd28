SELECT desk, trade_date, count(*) FILTER (prob_up > 0.5 AND prob_up <= 1) AS n_picks,
    concat('These are today''s buys: ', chr(10),
        string_agg(symbol || ': 1' || chr(10), '' ORDER BY symbol) FILTER (prob_up > 0.5 AND prob_up <= 1)) AS message
FROM {latest_calls}
GROUP BY desk, trade_date
