-- uses: converted_rows
SELECT source_table, row_no,
       CASE WHEN c.country IS NULL THEN 'no_country'
            WHEN length(c.country) >= 30 THEN 'long_country'
            WHEN c.points IS NULL THEN 'no_points'
            WHEN c.points <= 0 THEN 'points_not_positive' END AS reason,
       raw_country AS country, raw_points AS points
FROM converted_rows c WHERE source_table <> 'review_feed' AND reason IS NOT NULL
