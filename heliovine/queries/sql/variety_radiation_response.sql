-- uses: enrich_reviews
SELECT variety, count(*) AS nb_tested,
       avg(radiation_avg) AS radiation_mean, avg(points) AS points_mean,
       CASE WHEN max(radiation_avg) - min(radiation_avg) >= 1e-8
            THEN regr_slope(points, radiation_avg) END AS slope,
       CASE WHEN slope IS NOT NULL AND min(points) < max(points)
            THEN corr(points, radiation_avg) END AS pearson_r
FROM enrich_reviews WHERE variety IS NOT NULL GROUP BY variety HAVING count(*) > 20
