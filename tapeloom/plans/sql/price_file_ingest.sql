WITH numerals AS (
    SELECT *, list_transform(
        [trim(open_text, ' '), trim(high_text, ' '), trim(low_text, ' '), trim(close_text, ' '),
            trim(volume_text, ' ')],
        lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
    ) AS numbers
    FROM price_lines
    WHERE trim(close_text, ' ') IS DISTINCT FROM 'Close'
), typed AS (
    SELECT file_name, line_no, nullif(trim(symbol, ' '), '') AS symbol,
        CASE WHEN strftime(try_strptime(trim(date_text, ' '), '%Y-%b-%d'), '%Y-%b-%d') = trim(date_text, ' ')
            THEN try_strptime(trim(date_text, ' '), '%Y-%b-%d')::DATE END AS trade_date,
        numbers[1] AS open_px, numbers[2] AS high_px, numbers[3] AS low_px, numbers[4] AS close_px,
        CASE WHEN numbers[5] = floor(numbers[5]) THEN try_cast(numbers[5] AS BIGINT) END AS volume,
        coalesce(trim(close_text, ' '), '') IN ('', 'NA', 'N/A', 'NaN', 'null') AS no_close
    FROM numerals
)
SELECT * EXCLUDE (no_close),
    CASE WHEN symbol IS NULL THEN 'symbol' WHEN trade_date IS NULL THEN 'date'
        WHEN close_px IS NULL AND NOT no_close THEN 'close' END AS reject_reason
FROM typed
