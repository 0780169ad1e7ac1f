-- uses: union_all
SELECT DISTINCT country, province, region_1, region_2,
       translate(concat_ws(',', coalesce(region_2, region_1, province), country),
                 'éêèëäâáãàïíìîıôöóòûùúüñçčšșğÉÖŽŠ’ ',
                 'eeeeaaaaaiiiiiooooouuunccssgEOZS''+') AS place
FROM union_all
