-- uses: merge_reviews
SELECT country, province, region_1, region_2, count(*) AS n_reviews
FROM merge_reviews GROUP BY ALL
