-- uses: lowest_score_positions
SELECT * EXCLUDE (position) FROM lowest_score_positions
