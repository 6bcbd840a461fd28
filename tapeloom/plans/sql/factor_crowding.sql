WITH points AS (
    SELECT *, [f_value, f_growth, f_quality, f_momentum, f_size, f_leverage] AS point FROM factor_snapshots
    WHERE len(list_filter(point, lambda x: isfinite(x))) = 6
), pairs AS (
    SELECT own.snapshot_id, peer.snapshot_id AS peer_id, peer.style, peer.next_return
    FROM points own LEFT JOIN points peer ON own.as_of = peer.as_of AND own.symbol <> peer.symbol
        AND round(list_distance(own.point, peer.point) ** 2, 9) <= 1
), votes AS (
    SELECT snapshot_id, style AS peer_style, count(*) AS n_votes FROM pairs WHERE style IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY n_votes DESC, peer_style) = 1
)
SELECT snapshot_id, count(peer_id) AS n_peers, avg(next_return) FILTER (isfinite(next_return)) AS peer_return,
    peer_style, coalesce(n_votes, 0) AS n_votes
FROM pairs LEFT JOIN votes USING (snapshot_id) GROUP BY snapshot_id, peer_style, votes.n_votes
