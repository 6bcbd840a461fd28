WITH sequenced AS (SELECT *, 0 AS series FROM {daily_returns})
SELECT * FROM {signals_along_sequences}
