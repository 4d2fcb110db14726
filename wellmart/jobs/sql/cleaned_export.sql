-- uses: records=export_records, cleaned_records
SELECT record_no AS row_no, * EXCLUDE (file_id, record_no) FROM cleaned_records
