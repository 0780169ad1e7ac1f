-- uses: region_dimension place_query found_places
SELECT r.*, place, coalesce(f.lat, 0) AS lat, coalesce(f.lon, 0) AS lon,
       f.lat IS NOT NULL AS matched
FROM region_dimension r
JOIN place_query q
  ON [r.country, r.province, r.region_1, r.region_2]
     IS NOT DISTINCT FROM [q.country, q.province, q.region_1, q.region_2]
LEFT JOIN found_places f USING (place)
