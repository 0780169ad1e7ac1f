-- uses: merge_reviews
SELECT country, obs_year, n_reviews, points_mean, count(*) AS n_reports,
       max(report_id) AS last_report_id, avg(m07) FILTER (isfinite(m07) AND m07 >= 0) AS july_mean
FROM (SELECT country, count(*) AS n_reviews, avg(points) AS points_mean FROM merge_reviews GROUP BY ALL)
JOIN countries USING (country) JOIN station_years USING (country_code)
WHERE country_code <> ''
GROUP BY ALL
