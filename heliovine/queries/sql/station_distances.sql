-- uses: geocode_regions station_scan
SELECT id_region, country, province, region_1, region_2, station_id,
       2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(s.lat - r.lat) / 2) ^ 2
           + cos(radians(r.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - r.lon) / 2) ^ 2
       ))) AS distance_km,
       radiation_avg,
       row_number() OVER (
           PARTITION BY id_region ORDER BY round(distance_km, 6), station_id
       ) AS nearness
FROM geocode_regions r JOIN station_scan s ON r.matched = s.usable
WHERE matched
