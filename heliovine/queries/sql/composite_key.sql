-- uses: region_counts
SELECT country, province, region_1, region_2,
       concat_ws('-', country, province, region_1, region_2) AS region_key
FROM region_counts
