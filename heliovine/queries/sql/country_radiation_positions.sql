-- uses: enrich_reviews
SELECT country,
       try_cast(try_cast(avg(radiation_avg) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS radiation,
       count(*) AS nb_tested,
       row_number() OVER (ORDER BY round(avg(radiation_avg), 8) DESC, country) AS position
FROM enrich_reviews GROUP BY country
