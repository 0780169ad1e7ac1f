-- uses: extract_coordinates
SELECT e.search_text AS place, page_id, fetched_at, lat, lon
FROM extract_coordinates e JOIN geocoder_pages USING (page_id)
WHERE hit
QUALIFY row_number() OVER (PARTITION BY e.search_text ORDER BY fetched_at DESC, page_id DESC) = 1
