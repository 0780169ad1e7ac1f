-- uses: merge_reviews
SELECT country, province, variety, winery, points, price
FROM merge_reviews WHERE points BETWEEN 95 AND 100
