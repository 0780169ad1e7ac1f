-- uses: merge_reviews
SELECT *, row_number() OVER (
           PARTITION BY country, province ORDER BY points_mean DESC, number_tested DESC, winery
       ) AS row_number
FROM (
    SELECT country, province, winery, count(*) AS number_tested,
           try_cast(try_cast(avg(points) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS points_mean,
           try_cast(try_cast(avg(price) AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS price_mean
    FROM merge_reviews WHERE province IS NOT NULL AND winery IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5
)
QUALIFY row_number <= 3
