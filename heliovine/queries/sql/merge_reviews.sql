-- uses: filter_valid
SELECT DISTINCT * FROM filter_valid
