-- uses: reviews_with_region
SELECT country, province, region_1, region_2, variety, winery, points, price, id_region
FROM reviews_with_region
