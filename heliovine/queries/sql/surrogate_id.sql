-- uses: merge_reviews
SELECT *, row_number() OVER () AS id FROM merge_reviews
