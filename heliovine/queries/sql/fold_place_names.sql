-- uses: merge_reviews
SELECT DISTINCT name,
       translate(name,
                 'éêèëäâáãàïíìîıôöóòûùúüñçčšșğÉÖŽŠ’ ',
                 'eeeeaaaaaiiiiiooooouuunccssgEOZS''+') AS folded
FROM (SELECT unnest([country, province, region_1, region_2]) AS name FROM merge_reviews)
WHERE name IS NOT NULL
