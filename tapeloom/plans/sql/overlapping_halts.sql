SELECT a.halt_id, b.halt_id AS other_halt_id, symbol, greatest(a.starts_at, b.starts_at) AS overlap_start,
    least(a.ends_at, b.ends_at) AS overlap_end
FROM halt_periods a JOIN halt_periods b USING (symbol)
WHERE a.halt_id < b.halt_id AND overlap_start < coalesce(overlap_end, 'infinity')
