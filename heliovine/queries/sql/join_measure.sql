-- uses: nearest_station
SELECT id_region, country, province, region_1, region_2, radiation_avg FROM nearest_station
