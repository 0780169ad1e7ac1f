-- uses: station_lines
SELECT min(line_id) AS station_id, country_code, place, lat, lon, radiation_avg,
       count(*) AS n_lines, on_globe AND radiation_avg IS NOT NULL AS usable
FROM station_lines
GROUP BY country_code, place, lat, lon, months, on_globe, radiation_avg
