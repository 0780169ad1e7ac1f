-- uses: best_varieties country_variety_counts best_countries best_varieties_in_top_countries
-- uses: most_tested_varieties countries_for_top_varieties
SELECT report, row_number, country, variety, number_tested, count_variety,
       points_mean, points_stddev, price_mean, price_min, price_max, price_stddev
FROM (
    SELECT 'best_varieties' AS report, * FROM best_varieties
    UNION ALL BY NAME
    SELECT 'country_variety_counts' AS report, * FROM country_variety_counts
    UNION ALL BY NAME
    SELECT 'best_countries' AS report, * FROM best_countries
    UNION ALL BY NAME
    SELECT 'best_varieties_in_top_countries' AS report, * FROM best_varieties_in_top_countries
    UNION ALL BY NAME
    SELECT 'most_tested_varieties' AS report, * FROM most_tested_varieties
    UNION ALL BY NAME
    SELECT 'countries_for_top_varieties' AS report, * FROM countries_for_top_varieties
)
QUALIFY row_number() OVER (PARTITION BY report ORDER BY row_number) <= 100
