-- uses: geocode_regions
SELECT * EXCLUDE (id_region) FROM geocode_regions
