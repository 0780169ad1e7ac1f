-- uses: merge_reviews
SELECT country, province, variety, winery, points, price
FROM merge_reviews
WHERE price IS NOT NULL
ORDER BY price DESC, country, province NULLS FIRST, variety NULLS FIRST,
         winery NULLS FIRST, points
LIMIT 100
