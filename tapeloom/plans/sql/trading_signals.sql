WITH sequenced AS (SELECT *, symbol AS series FROM {daily_returns})
SELECT * FROM {signals_along_sequences}
