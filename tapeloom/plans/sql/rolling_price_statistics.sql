WITH framed AS (
    SELECT symbol, trade_date, (count(px) OVER (w ROWS 19 PRECEDING))::INT AS n_known,
        CASE WHEN n_known >= 15 THEN list(px) OVER (w ROWS 19 PRECEDING) END AS known,
        list(px) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS around,
        max(px) OVER (w ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS forward_max_5
    FROM {usable_closes}
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, n_known, list_min(known) AS min_20, list_max(known) AS max_20,
    list_stddev_samp(known) AS std_20, list_median(known) AS median_20,
    list_aggregate(known, 'quantile_cont', 0.9) AS p90_20,
    CASE WHEN min_20 < max_20 THEN list_sum([(x - list_avg(known)) ** 3 FOR x IN known]) / std_20 ** 3
        * n_known / (n_known - 1) / (n_known - 2) END AS skew_20,
    CASE WHEN list_count(around) = 5 THEN list_avg(around) END AS centred_mean_5, forward_max_5
FROM framed
