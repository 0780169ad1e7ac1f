-- uses: region_counts
SELECT concat_ws('-', country, province, region_1, region_2) AS region_key,
       count(*) AS n_regions, sum(c.n_reviews)::BIGINT AS n_reviews,
       (sum(c.n_reviews) * (count(*) - 1))::BIGINT AS extra_rows
FROM region_counts c GROUP BY ALL HAVING count(*) > 1
