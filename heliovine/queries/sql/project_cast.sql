-- uses: converted_rows
SELECT row_no, country, description, designation, points, price,
       province, region_1, region_2, variety, winery
FROM converted_rows WHERE source_table = 'reviews_extended'
