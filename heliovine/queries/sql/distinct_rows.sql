-- uses: union_all
SELECT DISTINCT * FROM union_all
