-- uses: pair_stats
SELECT country, variety, number_tested, price_mean, price_min, price_max, price_stddev,
       row_number() OVER (ORDER BY number_tested DESC, country, variety NULLS FIRST) AS row_number
FROM pair_stats
