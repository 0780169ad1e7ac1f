-- uses: country_radiation_positions
SELECT * EXCLUDE (position) FROM country_radiation_positions
