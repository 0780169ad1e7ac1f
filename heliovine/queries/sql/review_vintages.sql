-- uses: valid_rows
SELECT row_no, country, description, designation, points, price,
       province, region_1, region_2, variety, winery,
       nullif(taster_name, '') AS taster_name,
       [digits FOR digits IN regexp_extract_all(
            if(starts_with(title, winery), substr(title, length(winery) + 1), title), '[0-9]+'
        ) IF length(digits) = 4 AND digits BETWEEN '1900' AND '2099'][1]::INTEGER AS vintage
FROM valid_rows WHERE source_table = 'reviews_extended'
QUALIFY row_no = min(row_no) OVER (
       PARTITION BY country, description, designation, points, price,
       province, region_1, region_2, variety, winery
)
