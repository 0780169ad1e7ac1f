-- uses: distinct_rows covered_countries
SELECT count(*) AS n_distinct,
       count(*) - count(r.country) AS n_no_country,
       count(r.country) - count(c.country) AS n_uncovered,
       100 * (n_no_country + n_uncovered) / nullif(n_distinct, 0) AS loss_percent
FROM distinct_rows r LEFT JOIN covered_countries c ON r.country = c.country
