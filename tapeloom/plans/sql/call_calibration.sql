SELECT desk, floor(5 * prob_up / (1 + 1e-8))::INT AS bin_no, count(*) AS n_calls, avg(prob_up) AS mean_prob,
    avg(truth) AS hit_rate, avg((prob_up - truth) ** 2) AS brier,
    avg(-ln(greatest(if(truth = 1, prob_up, 1 - prob_up), 1e-15))) AS log_loss
FROM {judged_calls} GROUP BY ALL
