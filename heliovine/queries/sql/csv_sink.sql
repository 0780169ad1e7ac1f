-- uses: review_vintages
SELECT * FROM review_vintages
