-- uses: geocode_regions
WITH pulls AS (
    SELECT country,
           sum(cos(radians(lat)) * cos(radians(lon))) AS x,
           sum(cos(radians(lat)) * sin(radians(lon))) AS y,
           sum(sin(radians(lat))) AS z
    FROM geocode_regions WHERE matched GROUP BY country HAVING count(*) >= 3
), centres AS (
    SELECT country, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon
    FROM pulls WHERE sqrt(x * x + y * y + z * z) >= 1e-9
)
SELECT country, province, region_1, region_2, r.lat, r.lon,
       2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(c.lat - r.lat) / 2) ^ 2
           + cos(radians(r.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - r.lon) / 2) ^ 2
       ))) AS distance_km
FROM geocode_regions r JOIN centres c USING (country)
WHERE matched AND distance_km > 2000
