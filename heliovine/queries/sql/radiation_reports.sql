-- uses: price_by_points radiation_by_points variety_profile winery_profile
-- uses: lowest_score_positions top_score_rows country_radiation_positions
SELECT report, position, points, country, province, variety, winery, price, nb_tested,
       coalesce(radiation, avg_radiation) AS radiation
FROM (
    SELECT 'price_by_points' AS report, *,
       row_number() OVER (
         ORDER BY points
       ) AS position
    FROM price_by_points
    UNION ALL BY NAME
    SELECT 'radiation_by_points' AS report, *,
       row_number() OVER (
         ORDER BY points
       ) AS position
    FROM radiation_by_points
    UNION ALL BY NAME
    SELECT 'variety_profile' AS report, *,
       row_number() OVER (
         ORDER BY nb_tested DESC, variety NULLS FIRST
       ) AS position
    FROM variety_profile
    UNION ALL BY NAME
    SELECT 'winery_profile' AS report, *,
       row_number() OVER (
         ORDER BY nb_tested DESC, country, province NULLS FIRST, region_1 NULLS FIRST,
         region_2 NULLS FIRST, variety NULLS FIRST, winery NULLS FIRST
       ) AS position
    FROM winery_profile
    UNION ALL BY NAME
    SELECT 'lowest_score_groups' AS report, * FROM lowest_score_positions
    UNION ALL BY NAME
    SELECT 'top_score_rows' AS report, *,
       row_number() OVER (
         ORDER BY price, country, province NULLS FIRST, radiation NULLS FIRST
       ) AS position
    FROM top_score_rows
    UNION ALL BY NAME
    SELECT 'radiation_by_country' AS report, * FROM country_radiation_positions
)
WHERE position <= 100
