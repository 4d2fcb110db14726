-- uses: scan_csv_as_text
SELECT * EXCLUDE (field_count) FROM scan_csv_as_text
