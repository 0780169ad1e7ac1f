-- uses: pair_stats best_varieties
SELECT country, variety, points_mean, points_stddev,
       price_mean, price_min, price_max, price_stddev, number_tested,
       row_number() OVER (ORDER BY points_mean DESC, country, variety) AS row_number
FROM pair_stats
WHERE number_tested > 20
  AND variety IN (SELECT variety FROM best_varieties ORDER BY row_number LIMIT 20)
