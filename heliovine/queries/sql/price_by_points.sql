-- uses: enrich_reviews
SELECT points, count(*) AS nb_tested,
       try_cast(try_cast(avg(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS radiation,
       try_cast(try_cast(avg(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS avg_price,
       try_cast(try_cast(stddev_samp(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS stddev_price,
       max(price) AS max_price, min(price) AS min_price
FROM enrich_reviews GROUP BY ALL
