-- uses: union_all merge_reviews
WITH lost AS MATERIALIZED (
    SELECT row_number() OVER () AS number, *
    FROM (SELECT DISTINCT * EXCLUDE (country) FROM union_all WHERE country IS NULL AND points > 0)
), witnesses AS (
    SELECT number, [w.country, w.province, w.region_1, w.region_2] AS origin
    FROM lost l JOIN merge_reviews w USING (winery)
    WHERE (l.province IS NULL OR l.province = w.province)
      AND (l.region_1 IS NULL OR l.region_1 = w.region_1)
      AND (l.region_2 IS NULL OR l.region_2 = w.region_2)
), totals AS (
    SELECT number, count(*) AS total FROM witnesses GROUP BY ALL
), majorities AS (
    SELECT number, origin[1:depth] AS run, count(*) AS votes
    FROM witnesses JOIN totals USING (number), range(1, 5) depths(depth)
    GROUP BY number, run, total HAVING 2 * count(*) > total
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY len(run) DESC) = 1
)
SELECT lost.* EXCLUDE (number),
       run[1] AS found_country, run[2] AS found_province,
       run[3] AS found_region_1, run[4] AS found_region_2,
       coalesce(total, 0) AS n_witnesses, coalesce(votes, 0) AS n_agreeing
FROM lost LEFT JOIN totals USING (number) LEFT JOIN majorities USING (number)
