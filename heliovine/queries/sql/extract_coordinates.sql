WITH texts AS (
    SELECT page_id, search_text,
           regexp_extract(html, '(?s)nominatim_results.*?"lat": "([^"]*)"', 1) AS lat_text,
           regexp_extract(html, '(?s)nominatim_results.*?"lon": "([^"]*)"', 1) AS lon_text
    FROM geocoder_pages
), judged AS (
    SELECT *, coalesce(
               regexp_full_match(lat_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
               AND regexp_full_match(lon_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
               AND try_cast(lat_text AS DOUBLE) BETWEEN -90 AND 90
               AND try_cast(lon_text AS DOUBLE) BETWEEN -180 AND 180, false) AS hit
    FROM texts
)
SELECT page_id, search_text,
       if(hit, try_cast(lat_text AS DOUBLE), 0) AS lat,
       if(hit, try_cast(lon_text AS DOUBLE), 0) AS lon,
       hit
FROM judged
