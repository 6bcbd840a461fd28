SELECT *, [f_value, f_growth, f_quality] AS point FROM factor_snapshots
WHERE isfinite(f_value) AND isfinite(f_growth) AND isfinite(f_quality)
