SELECT line_id, source_file, nullif(country_code, '') AS country_code, nullif(place, '') AS place,
       lat, lon,
       [m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12] AS months,
       coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS on_globe,
       CASE WHEN len([m FOR m IN months IF m >= 0 AND isfinite(m)]) = 12
            THEN list_sum(months) / 12 END AS radiation_avg
FROM stations
