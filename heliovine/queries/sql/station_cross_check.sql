-- uses: station_scan station_lines
WITH usable AS (
    SELECT s.*, months FROM station_scan s JOIN station_lines ON line_id = station_id WHERE usable
)
SELECT a.station_id, a.radiation_avg,
       b.station_id AS neighbour_id, b.radiation_avg AS neighbour_radiation,
       CASE WHEN b.usable THEN 2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
       ))) END AS distance_km,
       list_distance(a.months, b.months) / sqrt(12) AS month_rmse
FROM usable a LEFT JOIN usable b ON a.station_id <> b.station_id
QUALIFY row_number() OVER (
    PARTITION BY a.station_id ORDER BY round(distance_km, 6), b.station_id
) = 1
