-- uses: records=file_records, cleaned_records
SELECT * FROM cleaned_records
