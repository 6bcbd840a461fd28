WITH levels AS (
    SELECT list_sort(list_distinct(list(sector))) AS sectors, list_sort(list_distinct(list(tier))) AS tiers,
        list_sort(list_distinct(flatten(list(tags)))) AS all_tags
    FROM listings
)
SELECT symbol, list_position(sectors, sector) - 1 AS sector_code,
    [if(x = sector, 1, 0) FOR x IN sectors] AS sector_vector,
    list_append([if(x = tier, 1, 0) FOR x IN tiers[2:]], (tier IS NULL)::INT) AS tier_vector,
    [if(list_contains(tags, x), 1, 0) FOR x IN all_tags] AS tag_vector
FROM listings, levels
