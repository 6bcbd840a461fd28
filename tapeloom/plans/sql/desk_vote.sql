WITH ballots AS (
    SELECT desk, symbol, trade_date, arg_max(prob_up, call_id) AS p FROM analyst_calls
    WHERE prob_up BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT symbol, trade_date, count(*)::INT AS n_desks, count_if(p > 0.5)::INT AS n_up,
    (2 * n_up > n_desks)::INT AS hard_vote,
    avg(p) AS mean_prob, (mean_prob > 0.5 + 1e-12)::INT AS soft_vote
FROM ballots GROUP BY symbol, trade_date
