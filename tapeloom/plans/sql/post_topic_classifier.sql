WITH used AS (SELECT * FROM {post_tokens}),
learnt AS (SELECT topic, token, sum(n_uses) AS n FROM used WHERE topic IS NOT NULL GROUP BY ALL),
topics AS (
    SELECT topic, count(*) AS n_posts, (SELECT coalesce(sum(n), 0) FROM learnt WHERE topic = p.topic) AS n_tokens
    FROM board_posts p WHERE topic IS NOT NULL GROUP BY topic
), scores AS (
    SELECT p.post_id, t.topic, ln(n_posts) + coalesce(sum(
        u.n_uses * ln((coalesce(l.n, 0) + 1) / (n_tokens + (SELECT count(DISTINCT token) FROM learnt)))), 0) AS score
    FROM board_posts p CROSS JOIN topics t
    LEFT JOIN (SELECT * FROM used SEMI JOIN learnt USING (token)) u ON u.post_id = p.post_id
    LEFT JOIN learnt l ON l.topic = t.topic AND l.token = u.token
    WHERE p.topic IS NULL
    GROUP BY p.post_id, t.topic, n_posts
)
SELECT post_id, first(topic ORDER BY score DESC, topic) AS predicted_topic, 1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY post_id) AS best FROM scores)
GROUP BY post_id
