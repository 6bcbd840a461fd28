WITH spans AS (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM price_archive
    GROUP BY ALL),
placed AS (
    SELECT symbol, trade_date, px, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS place
    FROM spans JOIN market_days ON trade_date BETWEEN first_day AND last_day
    LEFT JOIN {usable_closes} USING (symbol, trade_date)
), known AS (SELECT * FROM placed WHERE px IS NOT NULL)
SELECT p.symbol, p.trade_date, p.px AS close_px,
    CASE WHEN p.place - a.place <= 3 THEN a.px END AS forward_px,
    CASE WHEN b.place - p.place <= 3 THEN b.px END AS backward_px,
    coalesce(p.px, a.px + (b.px - a.px) * (p.place - a.place) / (b.place - a.place), a.px) AS linear_px,
    coalesce(p.px, a.px + (b.px - a.px) * (p.trade_date - a.trade_date) / (b.trade_date - a.trade_date), a.px)
        AS time_px
FROM placed p
ASOF LEFT JOIN known a ON p.symbol = a.symbol AND p.place >= a.place
ASOF LEFT JOIN known b ON p.symbol = b.symbol AND p.place <= b.place
