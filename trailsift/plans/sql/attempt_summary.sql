-- uses: histories
SELECT * FROM histories WHERE first_grade NOT IN (0, 100)
