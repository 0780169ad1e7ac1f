-- uses: geocode_regions reviews_with_region
SELECT m.*, count(page_id) AS n_pages, max(fetched_at) AS last_fetched_at,
       CASE WHEN count(page_id) = 0 THEN 'never_asked'
            WHEN bool_or(contains(html, 'nominatim_results')) THEN 'not_found'
            ELSE 'request_failed' END AS reason
FROM (
    SELECT place, count(DISTINCT id_region) AS n_regions, count(*) AS n_reviews
    FROM geocode_regions JOIN reviews_with_region USING (id_region)
    WHERE NOT matched GROUP BY ALL
) m
LEFT JOIN geocoder_pages ON search_text = place
GROUP BY ALL
