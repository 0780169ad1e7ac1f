-- uses: enrich_reviews
SELECT floor(radiation_avg::DECIMAL(30, 8))::BIGINT AS band, count(*) AS nb_tested,
       avg(points) AS points_mean, stddev_samp(points) AS points_stddev, avg(price) AS price_mean
FROM enrich_reviews GROUP BY ALL
