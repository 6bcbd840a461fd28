WITH points AS (SELECT * FROM {style_points})
SELECT a.snapshot_id, b.snapshot_id AS peer_id, list_distance(a.point, b.point) AS distance,
    row_number() OVER (PARTITION BY a.snapshot_id ORDER BY round(distance ** 2, 9), b.snapshot_id)::INT AS peer_rank
FROM points a JOIN points b ON a.snapshot_id <> b.snapshot_id
