-- uses: valid_rows
SELECT country,
       count(*) FILTER (NOT in_extended) AS only_base,
       count(*) FILTER (NOT in_base) AS only_extended,
       count(*) FILTER (in_base AND in_extended) AS in_both,
       (sum(n_rows) - count(*))::BIGINT AS repeated_rows
FROM (
    SELECT country, count(*) AS n_rows,
           bool_or(source_table = 'reviews_base') AS in_base,
           bool_or(source_table = 'reviews_extended') AS in_extended
    FROM valid_rows WHERE source_table <> 'review_feed'
    GROUP BY country, description, designation, points, price,
       province, region_1, region_2, variety, winery
)
GROUP BY ALL
