-- Each file's header (record_no 0) and records, split into unquoted fields.
WITH files AS (
    SELECT file_id,
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*")+') AS lines,
           regexp_replace(lines[1], '"[^"]*"', '', 'g') AS visible
    FROM production_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no,
           list_max(list_transform([',', ';', chr(9), '|'],
               lambda d, i: {'n': len(string_split(visible, d)), 'place': -i, 'd': d})).d AS delimiter
    FROM files
)
SELECT file_id, record_no, delimiter,
       list_transform(
           regexp_extract_all(line || delimiter, replace('((?:"[^"]*")+|[^D]*)[D]', 'D', delimiter), 1),
           lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
FROM lines
