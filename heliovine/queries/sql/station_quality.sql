-- uses: station_lines
SELECT line_id, source_file,
       line_id > min(line_id) OVER same_station AS repeated,
       NOT on_globe AS bad_coordinates,
       on_globe AND count(*) OVER same_station < count(*) OVER same_position AS shared_coordinates,
       radiation_avg IS NULL AS bad_months
FROM station_lines
WINDOW same_station AS (PARTITION BY country_code, place, lat, lon, months),
       same_position AS (PARTITION BY lat, lon)
QUALIFY repeated OR bad_coordinates OR shared_coordinates OR bad_months
