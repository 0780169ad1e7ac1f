-- uses: converted_rows
SELECT * FROM converted_rows WHERE length(country) < 30 AND points > 0
