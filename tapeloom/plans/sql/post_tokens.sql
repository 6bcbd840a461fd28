SELECT post_id, topic, token, count(*) AS n_uses
FROM (SELECT post_id, topic, unnest(regexp_extract_all(lower(body), '[\pL\pN_]{2,}')) AS token FROM board_posts)
GROUP BY ALL
