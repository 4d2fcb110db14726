WITH lines AS (
    SELECT * FROM (
        SELECT file_id, unnest(string_split(regexp_replace(
            left(regexp_replace(content, '^\x{FEFF}', ''), 65536), '"[^"]*("|$)', 'x', 'g'),
            chr(10))) AS line
        FROM production_files)
    WHERE line NOT IN ('', chr(13))
), winners AS (
    SELECT file_id, candidate, len(string_split(line, candidate)) - 1 AS per_line, count(*) AS agreeing
    FROM (SELECT *, unnest([',', ';', chr(9), '|']) AS candidate, unnest([1, 2, 3, 4]) AS place FROM lines)
    WHERE contains(line, candidate)
    GROUP BY file_id, candidate, place, per_line
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY agreeing DESC, per_line DESC, place) = 1
)
SELECT file_id, coalesce(candidate, ',') AS delimiter, coalesce(per_line, 0) AS per_line,
       coalesce(agreeing, 0) AS agreeing_lines,
       (SELECT count(*) FROM lines WHERE lines.file_id = f.file_id) AS sampled_lines
FROM production_files f LEFT JOIN winners USING (file_id)
