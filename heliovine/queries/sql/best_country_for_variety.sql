-- uses: pair_stats variety_stats
SELECT country, variety, points_mean, points_stddev,
       price_mean, price_min, price_max, price_stddev, number_tested,
       row_number() OVER (ORDER BY points_mean DESC, country) AS row_number
FROM pair_stats
WHERE number_tested > 20
  AND variety = (SELECT variety FROM variety_stats WHERE variety IS NOT NULL
                 ORDER BY number_tested DESC, variety LIMIT 1)
