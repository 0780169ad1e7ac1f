-- uses: pair_stats best_countries
SELECT country, variety, points_mean, points_stddev,
       price_mean, price_min, price_max, number_tested, price_stddev,
       row_number() OVER (ORDER BY points_mean DESC, country, variety NULLS FIRST) AS row_number
FROM pair_stats
WHERE number_tested > 20
  AND country IN (SELECT country FROM best_countries ORDER BY row_number LIMIT 10)
