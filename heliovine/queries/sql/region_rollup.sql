-- uses: merge_reviews
SELECT (4 - bit_count(grouping(country, province, region_1, region_2)))::INTEGER AS depth,
       country, province, region_1, region_2,
       count(*) AS number_tested, count(DISTINCT variety) AS count_variety,
       try_cast(try_cast(avg(points) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS points_mean,
       try_cast(try_cast(avg(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS price_mean
FROM merge_reviews GROUP BY ROLLUP (country, province, region_1, region_2) HAVING count(*) > 0
