-- uses: enrich_reviews
SELECT country, points, province, price,
       try_cast(try_cast(radiation_avg AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS radiation
FROM enrich_reviews
WHERE price IS NOT NULL AND points = (SELECT max(points) FROM enrich_reviews)
ORDER BY price, country, province NULLS FIRST, radiation NULLS FIRST LIMIT 20
