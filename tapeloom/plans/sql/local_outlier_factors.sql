WITH edges AS (SELECT * FROM {ranked_peers} WHERE peer_rank <= 20),
radii AS (SELECT snapshot_id AS peer_id, max(distance) AS radius FROM edges GROUP BY snapshot_id),
densities AS (
    SELECT snapshot_id, 1 / (avg(greatest(distance, radius)) + 1e-10) AS density
    FROM edges JOIN radii USING (peer_id) GROUP BY snapshot_id
)
SELECT e.snapshot_id, -avg(peer.density / own.density) AS negative_factor, negative_factor < -1.5 AS is_outlier
FROM edges e JOIN densities own ON own.snapshot_id = e.snapshot_id JOIN densities peer ON peer.snapshot_id = e.peer_id
GROUP BY e.snapshot_id
