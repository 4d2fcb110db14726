-- uses: csv_lines, source_headers
WITH headers AS (
    SELECT f.file_id, coalesce(fields, []) AS found,
           (SELECT list(header_name ORDER BY expected_position) FROM source_headers) AS expected
    FROM production_files f LEFT JOIN csv_lines h ON h.file_id = f.file_id AND record_no = 0
), positions AS (
    SELECT file_id, header_name, list_position(expected, header_name) AS expected_position,
           list_position(found, header_name) AS found_position
    FROM (SELECT *, unnest(list_distinct(found || expected)) AS header_name FROM headers)
)
SELECT file_id, header_name,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'extra' ELSE 'moved' END AS issue,
       expected_position, found_position
FROM positions WHERE expected_position IS DISTINCT FROM found_position
