WITH links AS (SELECT DISTINCT * FROM ownership_links WHERE held_symbol IS NOT NULL),
ends AS (
    SELECT holder_symbol AS symbol, held_symbol AS other_symbol, stake FROM links
    UNION ALL SELECT held_symbol, holder_symbol, stake FROM links
), weights AS (
    SELECT symbol, other_symbol, sum(if(stake > 0 AND isfinite(stake) AND symbol <> other_symbol, stake, 0)) AS w
    FROM ends GROUP BY ALL
), degrees AS (SELECT symbol, sum(w) AS d FROM weights GROUP BY ALL)
SELECT weights.symbol, other_symbol, -w AS laplacian, -w / sqrt(a.d * b.d) AS normalised
FROM weights JOIN degrees a ON a.symbol = weights.symbol JOIN degrees b ON b.symbol = other_symbol WHERE w > 0
UNION ALL SELECT symbol, symbol, d, if(d > 0, 1, 0) FROM degrees
