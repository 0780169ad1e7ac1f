-- uses: feed_messages found_places station_scan
WITH nearest AS (
    SELECT p.place, station_id, radiation_avg
    FROM found_places p JOIN station_scan s ON s.usable
    QUALIFY row_number() OVER (
       PARTITION BY p.place
       ORDER BY round(2 * 6371.0088 * asin(least(1, sqrt(
           sin(radians(s.lat - p.lat) / 2) ^ 2
           + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ^ 2
       ))), 6), station_id
    ) = 1
)
SELECT message_id, country, variety, points, price, nearest.*
FROM feed_messages JOIN nearest ON place =
       translate(concat_ws(',', coalesce(region_2, region_1, province), country),
                 'éêèëäâáãàïíìîıôöóòûùúüñçčšșğÉÖŽŠ’ ',
                 'eeeeaaaaaiiiiiooooouuunccssgEOZS''+')
