-- uses: priced_rows
SELECT * FROM priced_rows
