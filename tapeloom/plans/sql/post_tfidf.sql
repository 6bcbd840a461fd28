WITH raw AS (
    SELECT post_id, token, n_uses, count(*) OVER (PARTITION BY token) AS n_posts,
        n_uses * (ln((1 + (SELECT count(*) FROM board_posts)) / (1 + n_posts)) + 1) AS weight
    FROM {post_tokens}
)
SELECT * REPLACE (weight / sqrt(sum(weight * weight) OVER (PARTITION BY post_id)) AS weight) FROM raw
