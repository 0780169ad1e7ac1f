-- uses: merge_reviews
SELECT country, province, variety, winery, points, price
FROM merge_reviews ORDER BY points DESC, price NULLS LAST
