WITH edges AS (SELECT * FROM {ranked_peers} WHERE peer_rank <= 5)
SELECT snapshot_id, peer_rank, peer_id, distance,
    EXISTS (SELECT 1 FROM edges back WHERE back.snapshot_id = e.peer_id AND back.peer_id = e.snapshot_id) AS is_mutual
FROM edges e
