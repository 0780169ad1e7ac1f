-- uses: enrich_reviews
SELECT 'raw_rows' AS stage, count(*) AS n_rows FROM union_all
UNION ALL SELECT 'reviews', count(*) FROM merge_reviews
UNION ALL SELECT 'regions', count(*) FROM region_dimension
UNION ALL SELECT 'located_regions', count(*) FROM geocode_regions WHERE matched
UNION ALL SELECT 'stations', count(*) FROM station_scan
UNION ALL SELECT 'usable_stations', count(*) FROM station_scan WHERE usable
UNION ALL SELECT 'regions_with_radiation', count(*) FROM nearest_station
UNION ALL SELECT 'enriched_reviews', count(*) FROM enrich_reviews
