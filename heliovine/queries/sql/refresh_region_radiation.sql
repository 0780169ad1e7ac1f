-- uses: nearest_station
WITH first_files AS (
    SELECT source_file FROM stations GROUP BY source_file
    QUALIFY row_number() OVER (ORDER BY source_file) <= count(*) OVER () // 2
), first_match AS (
    SELECT id_region, station_id, radiation_avg
    FROM station_distances JOIN stations ON line_id = station_id
    WHERE source_file IN (FROM first_files)
    QUALIFY nearness = min(nearness) OVER (PARTITION BY id_region)
)
SELECT country, province, region_1, region_2,
       f.station_id AS old_station_id, n.station_id AS new_station_id,
       f.radiation_avg AS old_radiation_avg, n.radiation_avg AS new_radiation_avg
FROM nearest_station n LEFT JOIN first_match f USING (id_region)
WHERE f.station_id IS DISTINCT FROM n.station_id
