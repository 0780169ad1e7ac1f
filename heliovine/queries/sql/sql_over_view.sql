-- uses: reviews_with_region nearest_station
SELECT r.country, count(*) AS n_reviews, count(DISTINCT id_region) AS n_regions,
       count(radiation_avg) AS n_enriched,
       avg(radiation_avg) - (SELECT avg(radiation_avg) FROM station_scan WHERE usable)
           AS extra_radiation
FROM reviews_with_region r LEFT JOIN nearest_station USING (id_region)
GROUP BY r.country
