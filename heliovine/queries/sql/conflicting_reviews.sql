-- uses: merge_reviews
SELECT description, winery, count(*) AS n_versions,
       min(points) AS min_points, max(points) AS max_points,
       min(price) AS min_price, max(price) AS max_price,
       concat_ws(',',
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [designation]) > 1, 'designation', NULL),
           if(count(DISTINCT [points]) > 1, 'points', NULL),
           if(count(DISTINCT [price]) > 1, 'price', NULL),
           if(count(DISTINCT [province]) > 1, 'province', NULL),
           if(count(DISTINCT [region_1]) > 1, 'region_1', NULL),
           if(count(DISTINCT [region_2]) > 1, 'region_2', NULL),
           if(count(DISTINCT [variety]) > 1, 'variety', NULL)
       ) AS differing
FROM merge_reviews WHERE description IS NOT NULL GROUP BY ALL HAVING count(*) > 1
