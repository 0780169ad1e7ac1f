-- uses: valid_rows
SELECT country, description, designation, points, price,
       province, region_1, region_2, variety, winery,
       bool_and(source_table = 'review_feed') AS is_new
FROM valid_rows GROUP BY ALL
