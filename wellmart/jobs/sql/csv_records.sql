-- uses: csv_lines
SELECT r.*, h.fields AS header
FROM csv_lines r JOIN csv_lines h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0
