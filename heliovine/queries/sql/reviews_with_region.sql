-- uses: merge_reviews region_dimension
SELECT m.*, id_region
FROM merge_reviews m
JOIN region_dimension r
  ON [m.country, m.province, m.region_1, m.region_2]
     IS NOT DISTINCT FROM [r.country, r.province, r.region_1, r.region_2]
