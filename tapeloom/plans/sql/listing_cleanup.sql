WITH tagged AS (
    SELECT *, unnest(if(len(tags) > 0, generate_series(1, len(tags)), [0]))::INT AS tag_no FROM listings
)
SELECT symbol, tag_no, tags[tag_no] AS tag,
    nullif(lower(trim(regexp_replace(company_name, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS clean_name,
    length(clean_name)::INT AS name_length, len(string_split(clean_name, ' '))::INT AS n_words,
    CASE lower(trim(tier, ' ')) WHEN 'entry' THEN 0 WHEN 'standard' THEN 1 WHEN 'prime' THEN 2 END AS tier_code
FROM tagged
