-- uses: variety_stats
SELECT variety, points_mean, points_stddev,
       price_mean, price_min, price_max, price_stddev, number_tested,
       row_number() OVER (ORDER BY points_mean DESC, variety NULLS FIRST) AS row_number
FROM variety_stats
WHERE number_tested > 20
