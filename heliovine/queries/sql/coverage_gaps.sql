-- uses: merge_reviews covered_countries
SELECT country, count(*) AS n_reviews
FROM merge_reviews ANTI JOIN covered_countries USING (country) GROUP BY ALL
