WITH points AS (SELECT * FROM {style_points}),
nearest AS (
    SELECT a.snapshot_id, b.style, b.next_return
    FROM points a LEFT JOIN points b ON year(b.as_of) < 2020 AND b.style IS NOT NULL AND isfinite(b.next_return)
    WHERE year(a.as_of) >= 2020
    QUALIFY row_number() OVER (
        PARTITION BY a.snapshot_id ORDER BY round(list_distance(a.point, b.point) ** 2, 9), b.snapshot_id) <= 5
)
SELECT snapshot_id, first(style ORDER BY n DESC, style) AS predicted_style, nullif(max(n), 0)::INT AS n_votes,
    avg(next_return) AS predicted_return
FROM (SELECT *, count(style) OVER (PARTITION BY snapshot_id, style) AS n FROM nearest)
GROUP BY snapshot_id
