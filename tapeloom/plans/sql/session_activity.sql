WITH localised AS (
    SELECT symbol, quantity, traded_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS clock FROM {valid_trades}
), placed AS (
    SELECT *, clock::DATE AS local_date,
        CASE WHEN clock::TIME < '09:30:00' THEN 'pre' WHEN clock::TIME <= '16:00:00' THEN 'regular'
            ELSE 'post' END AS session
    FROM localised
), spanned AS (
    SELECT *, min(clock) OVER w AS earliest, max(clock) OVER w AS latest
    FROM placed WINDOW w AS (PARTITION BY symbol, local_date, session)
)
SELECT symbol, local_date, session, count(*) AS n_trades, sum(quantity)::BIGINT AS volume, min(clock) AS first_local,
    (sum(quantity) FILTER (clock < earliest + INTERVAL 30 MINUTE))::BIGINT AS opening_volume,
    (sum(quantity) FILTER (clock > latest - INTERVAL 30 MINUTE))::BIGINT AS closing_volume
FROM spanned GROUP BY ALL
