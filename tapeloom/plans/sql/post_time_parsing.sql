WITH parsed AS (
    SELECT post_id, trim(posted_text, ' ') AS written, CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(written,
            '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
            THEN try_strptime(written[:19], '%Y-%m-%dT%H:%M:%S')
                - to_minutes(written[20:22]::INT * 60 + (written[20] || written[24:25])::INT)
        WHEN regexp_full_match(written, '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(written, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(written, '\d{1,10}') THEN make_timestamp(written::BIGINT * 1000000)
    END AS posted_at
    FROM board_posts
)
SELECT post_id, posted_at, dayname(posted_at) AS day_name, isoyear(posted_at)::INT AS iso_year,
    week(posted_at)::INT AS iso_week, date_trunc('hour', posted_at) AS hour_floor,
    make_timestamp(round_even(epoch(posted_at) / 3600, 0)::BIGINT * 3600000000) AS nearest_hour
FROM parsed
