WITH documents AS (SELECT post_id, CASE WHEN json_valid(meta_json) THEN meta_json END AS meta FROM board_posts),
mentions AS (
    SELECT post_id, meta, unnest(json_extract(meta, '$.mentions[*]')) AS mention,
        generate_subscripts(json_extract(meta, '$.mentions[*]'), 1)::INT AS mention_no
    FROM documents
)
SELECT post_id, mention_no, mention ->> '$.symbol' AS symbol, mention ->> '$.view.stance' AS view_stance,
    CASE WHEN json_type(mention, '$.view.days') LIKE '%BIGINT' THEN (mention ->> '$.view.days')::BIGINT END
        AS view_days,
    meta ->> '$.author.handle' AS author_handle,
    CASE WHEN json_type(meta, '$.author.karma') LIKE '%BIGINT' THEN (meta ->> '$.author.karma')::BIGINT END
        AS author_karma
FROM mentions
