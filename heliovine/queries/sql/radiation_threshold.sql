-- uses: enrich_reviews
WITH members AS (
    SELECT variety, radiation_avg, points FROM enrich_reviews WHERE variety IS NOT NULL
    UNION ALL SELECT NULL, radiation_avg, points FROM enrich_reviews
), rounded AS (
    SELECT variety, points,
           try_cast(try_cast(radiation_avg AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS radiation
    FROM members
), splits AS (
    SELECT c.variety, threshold,
           count(*) FILTER (radiation <= threshold) AS n_low,
           count(*) FILTER (radiation > threshold) AS n_high,
           avg(points) FILTER (radiation <= threshold) AS mean_low,
           avg(points) FILTER (radiation > threshold) AS mean_high
    FROM (SELECT DISTINCT variety, radiation AS threshold FROM rounded) c
    JOIN rounded r ON c.variety IS NOT DISTINCT FROM r.variety
    GROUP BY ALL
)
SELECT * FROM splits WHERE n_low > 20 AND n_high > 20 AND mean_high < mean_low
QUALIFY row_number() OVER (
    PARTITION BY variety
    ORDER BY round(n_low * n_high / (n_low + n_high) * (mean_low - mean_high) ^ 2, 6) DESC,
             threshold
) = 1
