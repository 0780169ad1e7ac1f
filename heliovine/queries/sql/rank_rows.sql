-- uses: region_counts
SELECT *,
       row_number() OVER (
           ORDER BY n_reviews DESC, country, province NULLS FIRST,
           region_1 NULLS FIRST, region_2 NULLS FIRST
       ) AS row_number
FROM region_counts
