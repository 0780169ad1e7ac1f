-- uses: merge_reviews
WITH members AS (
    SELECT unnest([country, NULL]) AS country, points, price
    FROM merge_reviews WHERE price IS NOT NULL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY country ORDER BY points)
               + (count(*) OVER (PARTITION BY country, points) - 1) / 2 AS points_rank,
           rank() OVER (PARTITION BY country ORDER BY price)
               + (count(*) OVER (PARTITION BY country, price) - 1) / 2 AS price_rank
    FROM members
)
SELECT country, count(*) AS n_pairs,
       CASE WHEN min(points) < max(points) AND min(price) < max(price)
            THEN corr(points_rank, price_rank) END AS spearman_rho
FROM ranked GROUP BY country HAVING count(*) > 20
