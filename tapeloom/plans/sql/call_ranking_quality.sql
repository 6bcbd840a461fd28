WITH calls AS (SELECT * FROM {judged_calls} QUALIFY call_id = max(call_id) OVER (PARTITION BY desk, symbol,
    trade_date)),
placed AS (
    SELECT *, avg(truth) OVER (PARTITION BY desk, trade_date, prob_up) AS gain,
        row_number() OVER (w ORDER BY prob_up DESC) AS place, row_number() OVER (w ORDER BY truth DESC) AS ideal
    FROM calls WINDOW w AS (PARTITION BY desk, trade_date)
)
SELECT desk, trade_date, count(*) AS n_calls, sum(truth)::BIGINT AS n_movers,
    sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg_10,
    if(n_movers = 0, 0, dcg_10 / sum(truth / log2(ideal + 1)) FILTER (ideal <= 10)) AS ndcg_10,
    avg(gain) FILTER (place <= 10) AS precision_10
FROM placed GROUP BY desk, trade_date
