-- uses: country_stats
SELECT country, points_mean, points_stddev,
       price_mean, price_min, price_max, price_stddev, number_tested,
       row_number() OVER (ORDER BY points_mean DESC, country) AS row_number
FROM country_stats
