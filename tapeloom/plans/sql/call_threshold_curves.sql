WITH calls AS (SELECT * FROM {judged_calls}),
areas AS (
    SELECT desk, avg((sign(a.prob_up - b.prob_up) + 1) / 2) AS roc_auc
    FROM calls a JOIN calls b USING (desk) WHERE a.truth = 1 AND b.truth = 0 GROUP BY desk
), steps AS (
    SELECT DISTINCT desk, prob_up AS threshold, (sum(truth) OVER falling)::BIGINT AS tp,
        (sum(1 - truth) OVER falling)::BIGINT AS fp, tp / nullif(sum(truth) OVER whole, 0) AS recall,
        fp / nullif(sum(1 - truth) OVER whole, 0) AS false_rate, tp / (tp + fp) AS precision
    FROM calls WINDOW whole AS (PARTITION BY desk), falling AS (PARTITION BY desk ORDER BY prob_up DESC)
), gains AS (SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY desk ORDER BY threshold DESC) AS gain FROM steps)
SELECT * EXCLUDE (gain), sum(gain * precision) OVER (PARTITION BY desk) AS average_precision
FROM gains LEFT JOIN areas USING (desk)
