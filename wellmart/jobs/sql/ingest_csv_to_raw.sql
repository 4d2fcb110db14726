-- uses: cleaned_files, csv_file_verdicts
SELECT * FROM cleaned_files
WHERE file_id IN (SELECT file_id FROM csv_file_verdicts WHERE verdict IN ('warn', 'pass'))
