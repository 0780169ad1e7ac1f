-- uses: region_dimension found_places
WITH attempts AS (
    SELECT id_region, unnest([1, 2, 3, 4]) AS turn,
           unnest(['region_2', 'region_1', 'province', 'country']) AS level_name,
           unnest([region_2 || ',' || country, region_1 || ',' || country,
                   province || ',' || country, country]) AS name
    FROM region_dimension
), winners AS (
    SELECT * FROM attempts JOIN found_places
    ON place = translate(name,
                         'éêèëäâáãàïíìîıôöóòûùúüñçčšșğÉÖŽŠ’ ',
                         'eeeeaaaaaiiiiiooooouuunccssgEOZS''+')
    QUALIFY turn = min(turn) OVER (PARTITION BY id_region)
)
SELECT country, province, region_1, region_2, level_name, place, lat, lon
FROM region_dimension LEFT JOIN winners USING (id_region)
