-- uses: found_places
SELECT place AS search_text, page_id, fetched_at, lat, lon FROM found_places
