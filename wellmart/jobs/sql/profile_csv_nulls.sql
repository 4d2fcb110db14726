-- uses: csv_lines, missing_markers
WITH header AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_position,
           unnest(fields) AS header_name
    FROM csv_lines WHERE record_no = 0
)
SELECT h.*, count(record_no) FILTER (record_no <= 5000) AS head_records,
       count(marker) FILTER (record_no <= 5000) AS head_nulls,
       count(record_no) AS records, count(marker) FILTER (record_no > 0) AS null_count
FROM header h
LEFT JOIN csv_lines r ON r.file_id = h.file_id AND record_no > 0
LEFT JOIN missing_markers ON is_general AND marker = coalesce(fields[column_position], '')
GROUP BY ALL
