-- uses: merge_reviews
SELECT country,
       count(*) AS number_tested,
       try_cast(try_cast(avg(points) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS points_mean,
       try_cast(try_cast(stddev_samp(points) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS points_stddev,
       try_cast(try_cast(avg(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS price_mean,
       min(price) AS price_min,
       max(price) AS price_max,
       try_cast(try_cast(stddev_samp(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS price_stddev
FROM merge_reviews GROUP BY ALL
