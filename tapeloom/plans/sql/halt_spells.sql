WITH periods AS (
    SELECT symbol, starts_at, coalesce(ends_at, TIMESTAMP 'infinity') AS ends_at FROM halt_periods
    WHERE ends_at IS NULL OR ends_at > starts_at
), openings AS (
    SELECT DISTINCT symbol, starts_at AS spell_start FROM periods own
    WHERE NOT EXISTS (FROM periods WHERE symbol = own.symbol AND starts_at < own.starts_at AND ends_at >= own.starts_at)
), spells AS (
    SELECT periods.symbol, spell_start, nullif(max(ends_at), TIMESTAMP 'infinity') AS spell_end, count(*) AS n_halts,
        epoch_us(spell_end) - epoch_us(spell_start) AS micros
    FROM periods ASOF JOIN openings ON periods.symbol = openings.symbol AND starts_at >= spell_start
    GROUP BY 1, 2
)
SELECT symbol, spell_start, spell_end, n_halts, micros / 1e6 AS total_seconds,
    (micros // 86400000000)::INT AS days, (micros // 3600000000 % 24)::INT AS hours,
    (micros // 60000000 % 60)::INT AS minutes, micros % 60000000 / 1e6 AS seconds,
    (epoch_us(spell_start) - epoch_us(lag(spell_end) OVER (PARTITION BY symbol ORDER BY spell_start))) / 1e6 AS gap_seconds
FROM spells
