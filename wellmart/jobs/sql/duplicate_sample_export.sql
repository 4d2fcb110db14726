-- uses: export_duplicates
SELECT * EXCLUDE (key_rows), count(*) OVER () AS duplicate_rows
FROM export_duplicates ORDER BY row_no LIMIT 200
