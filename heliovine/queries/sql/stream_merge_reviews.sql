-- uses: feed_messages
SELECT DISTINCT country, description, designation, points, price,
       province, region_1, region_2, variety, winery
FROM feed_messages
