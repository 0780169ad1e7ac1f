-- uses: station_distances
SELECT * EXCLUDE (nearness) FROM station_distances WHERE nearness = 1
