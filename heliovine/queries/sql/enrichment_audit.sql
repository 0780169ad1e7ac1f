-- uses: reviews_with_region nearest_station
SELECT r.country, count(*) AS n_reviews, count(station_id) AS n_enriched,
       count(*) FILTER (s.country_code <> c.country_code) AS n_cross_border,
       avg(distance_km) AS mean_distance_km, max(distance_km) AS max_distance_km
FROM reviews_with_region r
LEFT JOIN nearest_station USING (id_region)
LEFT JOIN station_scan s USING (station_id)
LEFT JOIN countries c ON c.country = r.country
GROUP BY ALL
