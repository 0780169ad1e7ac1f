-- uses: append_new_reviews
SELECT row_number() OVER (
           ORDER BY is_new, country, province NULLS FIRST,
           region_1 NULLS FIRST, region_2 NULLS FIRST
       ) AS id_region,
       *
FROM (
    SELECT country, province, region_1, region_2, bool_and(is_new) AS is_new
    FROM append_new_reviews GROUP BY ALL
)
