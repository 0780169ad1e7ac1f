-- uses: union_all
SELECT DISTINCT * FROM union_all WHERE country IS NOT NULL
