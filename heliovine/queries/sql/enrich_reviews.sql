-- uses: reviews_with_region nearest_station
SELECT id, id_region, radiation_avg, r.* EXCLUDE (id, id_region)
FROM (SELECT row_number() OVER () AS id, * FROM reviews_with_region) r
JOIN nearest_station USING (id_region)
