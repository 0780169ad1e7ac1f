-- uses: best_countries
SELECT country, province, variety, winery, points, price
FROM merge_reviews
WHERE country IN (SELECT country FROM best_countries ORDER BY row_number LIMIT 10)
