-- uses: merge_reviews
SELECT winery, count(*) AS number_tested
FROM merge_reviews WHERE winery IS NOT NULL GROUP BY ALL HAVING count(*) > 20
