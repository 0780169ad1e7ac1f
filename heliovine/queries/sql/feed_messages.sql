-- uses: valid_rows
SELECT DISTINCT * FROM valid_rows WHERE source_table = 'review_feed'
