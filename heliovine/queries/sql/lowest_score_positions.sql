-- uses: enrich_reviews
SELECT country, province,
       try_cast(try_cast(avg(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS radiation,
       variety, count(*) AS nb_tested,
       row_number() OVER (
         ORDER BY nb_tested DESC, country, province NULLS FIRST, region_1 NULLS FIRST,
         region_2 NULLS FIRST, variety NULLS FIRST
       ) AS position
FROM enrich_reviews
WHERE price IS NOT NULL AND points = (SELECT min(points) FROM enrich_reviews)
GROUP BY country, province, region_1, region_2, variety
QUALIFY position <= 20
