-- uses: group_stats
SELECT * REPLACE (
    try_cast(try_cast(points_mean AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS points_mean,
    try_cast(try_cast(points_stddev AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS points_stddev,
    try_cast(try_cast(price_mean AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS price_mean,
    try_cast(try_cast(price_stddev AS DECIMAL(20, 8)) AS DECIMAL(10, 2)) AS price_stddev
)
FROM group_stats
