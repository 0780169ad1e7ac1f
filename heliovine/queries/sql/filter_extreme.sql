-- uses: merge_reviews
SELECT country, province, variety, winery, points, price
FROM merge_reviews WHERE price IS NOT NULL AND points = (SELECT max(points) FROM merge_reviews)
