-- uses: enrich_reviews
SELECT points, count(*) AS nb_tested,
       try_cast(try_cast(max(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS max_radiation,
       try_cast(try_cast(min(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS min_radiation,
       try_cast(try_cast(stddev_samp(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2))
           AS stddev_radiation,
       try_cast(try_cast(avg(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS avg_radiation
FROM enrich_reviews GROUP BY ALL
