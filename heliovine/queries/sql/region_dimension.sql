-- uses: region_counts
SELECT row_number() OVER (
           ORDER BY country, province NULLS FIRST,
           region_1 NULLS FIRST, region_2 NULLS FIRST
       ) AS id_region,
       country, province, region_1, region_2
FROM region_counts
