-- uses: enrich_reviews
SELECT 'radiation' AS measure, count(*) AS n_pairs,
       CASE WHEN min(radiation_avg) < max(radiation_avg) AND min(points) < max(points)
            THEN corr(points, radiation_avg) END AS pearson_r
FROM enrich_reviews WHERE radiation_avg IS NOT NULL
UNION ALL
SELECT 'price' AS measure, count(*) AS n_pairs,
       CASE WHEN min(price) < max(price) AND min(points) < max(points)
            THEN corr(points, price) END AS pearson_r
FROM enrich_reviews WHERE price IS NOT NULL
