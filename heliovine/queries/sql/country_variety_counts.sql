-- uses: country_stats count_distinct
SELECT country, number_tested, count_variety, points_mean, points_stddev,
       price_mean, price_min, price_max, price_stddev,
       row_number() OVER (ORDER BY count_variety DESC, country) AS row_number
FROM country_stats JOIN count_distinct USING (country)
