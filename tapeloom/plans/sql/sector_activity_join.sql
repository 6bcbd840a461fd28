WITH activity AS (
    SELECT symbol, 1 AS trade, price * quantity AS worth FROM {valid_trades}
    UNION ALL BY NAME SELECT symbol, 1 AS post FROM board_posts
    UNION ALL BY NAME SELECT symbol, 1 AS loan FROM margin_loans
)
SELECT sector, tier, sum(trade)::BIGINT AS n_trades, sum(worth) AS turnover, sum(post)::BIGINT AS n_posts,
    sum(loan)::BIGINT AS n_loans
FROM activity LEFT JOIN listings USING (symbol) GROUP BY sector, tier
