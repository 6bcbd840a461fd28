SELECT sector, date_trunc('month', trade_date)::DATE AS month_start,
    coalesce(avg(volume) FILTER (tier = 'entry'), 0) AS entry_volume,
    coalesce(avg(volume) FILTER (tier = 'standard'), 0) AS standard_volume,
    coalesce(avg(volume) FILTER (tier = 'prime'), 0) AS prime_volume, avg(volume) AS all_volume
FROM price_archive JOIN listings USING (symbol)
WHERE volume IS NOT NULL AND sector IS NOT NULL AND tier IN ('entry', 'standard', 'prime')
GROUP BY CUBE (sector, month_start) HAVING count(*) > 0
