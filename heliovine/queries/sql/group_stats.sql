-- uses: merge_reviews
SELECT country, province, count(*) AS number_tested,
       avg(points) AS points_mean, stddev_samp(points) AS points_stddev,
       min(points) AS points_min, max(points) AS points_max,
       avg(price) AS price_mean, stddev_samp(price) AS price_stddev,
       min(price) AS price_min, max(price) AS price_max
FROM merge_reviews GROUP BY ALL
