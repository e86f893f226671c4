-- uses: labelled_rows
SELECT * FROM labelled_rows WHERE label_month = DATE '2021-01-01'
