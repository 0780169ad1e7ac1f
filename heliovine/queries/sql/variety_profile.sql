-- uses: enrich_reviews
SELECT variety,
       try_cast(try_cast(avg(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS radiation,
       count(*) AS nb_tested,
       try_cast(try_cast(avg(points) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS avg_points,
       try_cast(try_cast(max(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS max_radiation,
       try_cast(try_cast(min(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS min_radiation,
       try_cast(try_cast(stddev_samp(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2))
           AS stddev_radiation,
       max(price) AS max_price, min(price) AS min_price,
       max(points) AS max_points, min(points) AS min_points,
       try_cast(try_cast(stddev_samp(points) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS stddev_points,
       try_cast(try_cast(stddev_samp(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS stddev_price
FROM enrich_reviews GROUP BY ALL
ORDER BY nb_tested DESC, variety NULLS FIRST LIMIT 30
