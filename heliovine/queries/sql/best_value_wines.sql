-- uses: merge_reviews
WITH priced AS (SELECT * FROM merge_reviews WHERE variety IS NOT NULL AND price > 0)
SELECT variety, points, price, country, province, winery, designation
FROM priced w
WHERE NOT EXISTS (
    SELECT 1 FROM priced rival
    WHERE rival.variety = w.variety AND rival.points >= w.points AND rival.price <= w.price
      AND (rival.points > w.points OR rival.price < w.price)
)
