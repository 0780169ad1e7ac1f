-- uses: geocode_regions
SELECT id_region, country, province, region_1, region_2 FROM geocode_regions WHERE matched
