-- uses: full_study_run
SELECT * FROM full_study_run WHERE stage IN ('raw_rows', 'reviews', 'regions', 'enriched_reviews')
