-- uses: merge_reviews
SELECT *, first_value(spelling) OVER (alike ORDER BY n_reviews DESC, spelling) AS preferred
FROM (
    SELECT country, level_name, spelling, count(*) AS n_reviews
    FROM merge_reviews UNPIVOT (spelling FOR level_name IN (province, region_1, region_2))
    GROUP BY ALL
)
WINDOW alike AS (
    PARTITION BY country, level_name, replace(lower(strip_accents(trim(spelling, ' '))), '’', '''')
)
QUALIFY count(*) OVER alike > 1
