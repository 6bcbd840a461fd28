WITH said AS (SELECT desk, truth, (prob_up > 0.5)::INT AS guess FROM {judged_calls}),
scores AS (
    SELECT desk, sum(truth * guess)::BIGINT AS tp, sum(guess)::BIGINT - tp AS fp, sum(truth)::BIGINT - tp AS fn,
        count(*) - tp - fp - fn AS tn, (tp + tn) / count(*) AS accuracy, tp / (tp + fp) AS precision,
        tp / (tp + fn) AS recall, 2 * tp / (2 * tp + fp + fn) AS f1, tp / (tp + fp + fn) AS jaccard,
        list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
        1 - (1 - accuracy) / (avg(truth) * (1 - avg(guess)) + avg(guess) * (1 - avg(truth))) AS kappa,
        corr(truth, guess) AS matthews
    FROM said GROUP BY desk
)
SELECT desk, tp, fp, fn, tn, coalesce(nullif(COLUMNS(* EXCLUDE (desk, tp, fp, fn, tn)), 'NaN'), 0) FROM scores
