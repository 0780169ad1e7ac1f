-- uses: station_distances
SELECT country, province, region_1, region_2,
       list(station_id ORDER BY nearness) AS station_ids,
       median(radiation_avg) AS radiation_median,
       arg_max(distance_km, nearness) AS farthest_km
FROM station_distances WHERE nearness <= 3 GROUP BY ALL
