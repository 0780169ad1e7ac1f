-- uses: merge_reviews
SELECT winery, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM merge_reviews WHERE winery IS NOT NULL GROUP BY winery
QUALIFY n_estimate * 1000 >= n_total
