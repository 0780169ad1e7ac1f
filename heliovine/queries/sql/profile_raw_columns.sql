WITH cells AS (
    SELECT 'reviews_base' AS source_table, *
    FROM (FROM reviews_base UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'reviews_extended', *
    FROM (FROM reviews_extended UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT source_table, column_name, count(row_no) AS n_rows,
       count(row_no) - count(nullif(cell, '')) AS n_missing,
       count(DISTINCT nullif(cell, '')) AS n_distinct,
       count(*) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *')) AS n_numbers,
       max(length(nullif(cell, '')))::INTEGER AS max_length
FROM cells GROUP BY ALL
