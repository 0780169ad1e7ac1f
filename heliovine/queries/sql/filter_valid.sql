-- uses: valid_rows
SELECT country, description, designation, points, price,
       province, region_1, region_2, variety, winery
FROM valid_rows WHERE source_table <> 'review_feed'
