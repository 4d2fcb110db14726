-- uses: csv_lines
SELECT f.file_id, file_name, coalesce(h.delimiter, ',') AS delimiter,
       array_to_string(h.fields, '|') AS header_names, coalesce(len(h.fields), 0) AS column_count,
       count(r.record_no) AS record_count,
       count(*) FILTER (len(r.fields) < len(h.fields)) AS short_records,
       count(*) FILTER (len(r.fields) > len(h.fields)) AS long_records
FROM production_files f
LEFT JOIN csv_lines h ON h.file_id = f.file_id AND h.record_no = 0
LEFT JOIN csv_lines r ON r.file_id = f.file_id AND r.record_no > 0
GROUP BY ALL
