SELECT snapshot_id, sector, as_of, count(*) OVER w AS n_peers, avg(f_momentum) OVER w AS peer_mean,
    (f_momentum - peer_mean) / nullif(stddev_samp(f_momentum) OVER w, 0) AS z_score,
    (rank() OVER (w ORDER BY f_momentum) + count(*) OVER (w ORDER BY f_momentum)) / 2 / n_peers AS peer_percentile
FROM factor_snapshots JOIN listings USING (symbol)
WHERE isfinite(f_momentum) AND sector IS NOT NULL
WINDOW w AS (PARTITION BY sector, as_of)
QUALIFY n_peers >= 3
