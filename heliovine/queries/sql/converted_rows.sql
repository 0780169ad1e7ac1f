SELECT * REPLACE (
           nullif(country, '') AS country,
           nullif(description, '') AS description,
           nullif(designation, '') AS designation,
           CASE WHEN regexp_full_match(points, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(trim(split_part(points, '.', 1)) AS INTEGER) END AS points,
           CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                 AND isfinite(try_cast(trim(price) AS DOUBLE))
                THEN try_cast(trim(price) AS DOUBLE) END AS price,
           nullif(province, '') AS province,
           nullif(region_1, '') AS region_1,
           nullif(region_2, '') AS region_2,
           nullif(variety, '') AS variety,
           nullif(winery, '') AS winery
       ),
       country AS raw_country,
       points AS raw_points
FROM (
    SELECT 'reviews_base' AS source_table, * FROM reviews_base
    UNION ALL BY NAME SELECT 'reviews_extended' AS source_table, * FROM reviews_extended
    UNION ALL BY NAME SELECT 'review_feed' AS source_table, * FROM review_feed
)
