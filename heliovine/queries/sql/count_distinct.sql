-- uses: merge_reviews
SELECT country, count(DISTINCT variety) AS count_variety FROM merge_reviews GROUP BY ALL
