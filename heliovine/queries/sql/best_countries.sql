-- uses: country_ranking_all
SELECT country, number_tested, points_mean, points_stddev,
       price_mean, price_min, price_max, price_stddev, row_number
FROM country_ranking_all WHERE number_tested > 20
