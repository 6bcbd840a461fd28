WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n_rows, dense_rank() OVER (ORDER BY as_of DESC) - 1 AS age,
        count(DISTINCT as_of) OVER () // 6 AS block
    FROM factor_snapshots
)
SELECT snapshot_id, (ntile(5) OVER (ORDER BY snapshot_id) - 1)::INT AS plain_fold,
    ((row_number() OVER (PARTITION BY beat_index ORDER BY snapshot_id) - 1) % 5)::INT AS stratified_fold,
    ((dense_rank() OVER (ORDER BY n_rows DESC, symbol) - 1) % 5)::INT AS group_fold,
    CASE WHEN age < 5 * block THEN (4 - age // block)::INT END AS time_fold
FROM sized
