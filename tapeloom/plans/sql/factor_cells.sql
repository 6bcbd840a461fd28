SELECT *, CASE WHEN isfinite(cell) THEN cell END AS x
FROM (
    SELECT snapshot_id, as_of, unnest(['f_value', 'f_growth', 'f_quality', 'f_momentum', 'f_size', 'f_leverage'])
        AS factor,
        unnest([f_value, f_growth, f_quality, f_momentum, f_size, f_leverage]) AS cell
    FROM factor_snapshots
)
