WITH wanting AS (SELECT * FROM factor_snapshots WHERE NOT coalesce(isfinite(f_leverage), false)),
nearest AS (
    SELECT a.snapshot_id, b.f_leverage AS lent, round(list_sum([gap * gap FOR gap IN
        [a.f_value - b.f_value, a.f_growth - b.f_growth, a.f_quality - b.f_quality] IF isfinite(gap)]), 9) AS squared
    FROM wanting a, {style_points} b
    WHERE isfinite(b.f_leverage) AND squared IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.snapshot_id ORDER BY squared, b.snapshot_id) <= 5
)
SELECT snapshot_id, count(lent)::INT AS n_donors,
    coalesce(avg(lent), (SELECT avg(f_leverage) FROM factor_snapshots WHERE isfinite(f_leverage))) AS filled_leverage
FROM wanting LEFT JOIN nearest USING (snapshot_id) GROUP BY snapshot_id
