-- uses: review_vintages nearest_station upsert_station_years
SELECT v.country, vintage, count(*) AS nb_tested, avg(points) AS points_mean,
       avg(y.radiation_avg) AS year_radiation, avg(s.radiation_avg) AS usual_radiation
FROM review_vintages v
JOIN nearest_station n
  ON [v.country, v.province, v.region_1, v.region_2]
     IS NOT DISTINCT FROM [n.country, n.province, n.region_1, n.region_2]
JOIN station_scan s USING (station_id)
JOIN upsert_station_years y
  ON y.country_code = s.country_code AND y.place = s.place AND obs_year = vintage
WHERE y.radiation_avg IS NOT NULL
GROUP BY ALL
