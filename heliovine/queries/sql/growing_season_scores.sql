-- uses: nearest_station reviews_with_region
SELECT n.country, n.province, n.region_1, n.region_2,
       if(g.lat >= 0, 'north', 'south') AS hemisphere,
       if(g.lat >= 0, m04 + m05 + m06 + m07 + m08 + m09 + m10,
                      m10 + m11 + m12 + m01 + m02 + m03 + m04) / 7 AS season_radiation,
       radiation_avg, count(*) AS nb_tested, avg(points) AS points_mean
FROM nearest_station n
JOIN geocode_regions g USING (id_region)
JOIN reviews_with_region USING (id_region)
JOIN stations ON line_id = station_id
GROUP BY ALL
