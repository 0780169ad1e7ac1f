-- uses: merge_reviews
SELECT row_number() OVER (
           ORDER BY country, province NULLS FIRST,
           region_1 NULLS FIRST, region_2 NULLS FIRST,
           description NULLS FIRST, designation NULLS FIRST, points, price NULLS FIRST,
           variety NULLS FIRST, winery NULLS FIRST
       ) AS id,
       *
FROM merge_reviews
